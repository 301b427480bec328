"""Tests that token files exactly round-trip the tokenizer's output for unsplit texts, using synthetic documents."""

import os
import pickle
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillstream.llm import tokenizing
from tillstream.llm.queries import read_table, tokenized_documents
from tillstream.llm.tasks import published
from tillstream.llm.token_files import TokenSequences, read_documents, write_token_files

BYTE_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(str(BYTE_BPE_PATH))

FRAGMENTS = [
    *" " * 4,
    *"\n\t\r.,!'7éà😀\x85\xa0\x1c\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    "the",
    "'s",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(BYTE_BPE_PATH.read_text("utf-8"))


def encode_texts(encoder, texts):
    blocks = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    return [
        text_tokens.tolist()
        for ids, end_offsets in blocks
        for text_tokens in np.split(ids, end_offsets[:-1])
    ]


def whole(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(whole, texts))


def test_small_blocks_and_full_cache_do_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BLOCK_BYTES", 700)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    texts = [generate_text(random.Random(seed), 30 * seed) for seed in range(20)]
    assert encode_texts(encoder, texts) == list(map(whole, texts))


@pytest.mark.parametrize(
    "file", [BYTE_BPE_PATH, WORD_BPE_PATH], ids=lambda path: path.stem
)
def test_encodes_special_tokens_as_text_with_each_tokenizer(file):
    texts = ["Hello,  World <|endoftext|> again.", ""]
    tokenizer = Tokenizer.from_file(str(file))
    tokenizer.encode_special_tokens = True
    encoder = tokenizing.TextEncoder(file.read_text("utf-8"), special_as_text=True)
    assert encode_texts(encoder, texts) == [whole(text, tokenizer) for text in texts]


@pytest.mark.parametrize(
    ("end_id", "length", "id_type"), [(0, 16, pa.uint16()), (70_000, 1, pa.uint32())]
)
def test_documents_and_sequences_round_trip(
    strained_spark, tmp_path, end_id, length, id_type
):
    rng = random.Random(6)
    folder = str(tmp_path / "my tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        "!!! the end id is a character too",
        *[generate_text(rng, n) for n in range(40)],
    ]
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    docs_df = with_conflicting_columns(
        table(strained_spark, rng.sample(rows, len(rows))), "rank_0", "start"
    )
    write_token_files(
        docs_df, folder, end_id, sequence_length=length, batch_sequences=64
    )

    doc_tokens = [[*whole(text), end_id] for _, text in rows]
    offsets = accumulate(map(len, doc_tokens), initial=0)
    expected = [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, doc_tokens)
    ]
    assert_rows_equal(read_documents(strained_spark, folder), expected)

    sequences = TokenSequences(folder)
    assert np.concatenate(
        [ids[np.array(mask)] for ids, mask in sequences]
    ).tolist() == sum(doc_tokens, [])
    allocated_bytes, (ids, mask) = pa.total_allocated_bytes(), sequences[-1]
    assert (
        pa.total_allocated_bytes() <= allocated_bytes
        and not ids.flags.owndata
        and len(ids) == len(mask) == length
    )
    assert np.array_equal(pickle.loads(pickle.dumps(sequences))[-1][0], ids)

    files = sorted(Path(folder).glob("*.arrow"))
    stream_table = pa.ipc.open_stream(files[0].read_bytes()[8:]).read_all()
    assert len(files) > 1 and stream_table == pa.ipc.open_file(files[0]).read_all()
    assert stream_table["input_ids"].type == pa.list_(id_type, length)


def assert_written_in_order(spark, folder, rows):
    assert [
        row.doc_id for row in read_documents(spark, folder).orderBy("start").collect()
    ] == [row[0] for row in rows]
    token_stream = np.concatenate(
        [ids[np.array(mask)] for ids, mask in TokenSequences(folder)]
    )
    assert token_stream.tolist() == [
        token_id for _, text in rows for token_id in (*whole(text), 0)
    ]


def test_preserves_storage_order_when_files_are_split_and_bin_packed(
    spark, tmp_path, root
):
    session = spark.newSession()
    rng = random.Random(3)
    stored_rows = []
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    (tmp_path / "docs").mkdir()
    for part, num_rows in enumerate([1, 2, 0, 150, 3, 4, 1], 99_997):
        rows = [
            (rng.choice([None, 1, rng.randrange(999)]), generate_text(rng, 40))
            for _ in range(num_rows)
        ]
        arrow_table = table(session, rows).toArrow()
        pq.write_table(
            arrow_table, tmp_path / "docs" / f"part-{part}.parquet", row_group_size=10
        )
        stored_rows += rows
    docs_df = with_conflicting_columns(
        session.read.parquet(str(tmp_path / "docs")), "split"
    )
    assert to_tuples(docs_df.select("doc_id", "text")) != stored_rows

    write_token_files(docs_df, root, 0, sequence_length=32, as_stored=True)
    assert_written_in_order(session, root, stored_rows)
    assert len(list(Path(root).glob("*.arrow"))) > max(
        6, docs_df.rdd.getNumPartitions()
    )


def test_preserves_partition_order_for_non_file_sources(spark, root):
    rows = list(enumerate(EDGE_CASE_TEXTS))[::-1]
    write_token_files(table(spark, rows), root, 0, as_stored=True)
    assert_written_in_order(spark, root, rows)
    with pytest.raises(ValueError, match="either"):
        write_token_files(
            table(spark, rows), root, 0, order=[col("text")], as_stored=True
        )


@pytest.mark.parametrize("as_stored", [False, True])
def test_handles_empty_input_and_rejects_existing_output(spark, root, as_stored):
    write_token_files(table(spark, []), root, 0, as_stored=as_stored)
    assert (
        read_documents(spark, root).collect() == [] and len(TokenSequences(root)) == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), root, 0)


def test_task_output_commit_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/tokens.arrow"
    with pytest.raises(ConnectionError), published(uri) as sink:
        sink.write(b"half")
        raise ConnectionError
    assert list(tmp_path.glob("[!_]*")) == []
    for _ in range(2):
        with published(uri) as sink:
            sink.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!_]*")] == [b"whole"]


def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(
        to_tuples(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    ):
        ids = np.array([*whole(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(tokenized_documents(spark, sample_dir), expected)
