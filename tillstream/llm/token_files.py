"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map for random access.

Each file is an uncompressed Arrow IPC stream followed by a footer that indexes its batches. Each row is one sequence:

- `input_ids`: a fixed-size list of token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
- `attention_mask`: a fixed-size list of booleans, false for the padding in the last sequence of a file.
- `doc_ids` and `doc_ends`: the documents that end in the sequence, and the exclusive end offset of each.

Documents are packed contiguously and can span sequences. All batches in a file except the last have the same number of
rows, so a sequence is located with a single division. The Parquet table `manifest` lists the files in order and is
written last: a directory without it is incomplete.
"""

import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    input_file_block_start,
    input_file_name,
    lit,
    lpad,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillstream.llm.columns import to_utf8_bytes
from tillstream.llm.tasks import (
    rows_to_batches,
    resolve_filesystem,
    create_output_dir,
    open_file,
    prepare_workers,
    published,
    batches_to_rows,
)
from tillstream.llm.tokenizing import get_worker_encoder
from tillstream.operators.skew import repartition_for_fanout
from tillstream.storage.files import FileSystem

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_FILES_SCHEMA = pa.schema(
    {
        "split": pa.string(),
        "file": pa.string(),
        "sequences": pa.int64(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class _TokenFileFormat:
    sequence_length: int
    batch_sequences: int
    end_id: int
    id_type: type
    special_as_text: bool


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_file: str | None = None,
    order: Sequence[Column] | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = SEQUENCES_PER_BATCH,
    special_as_text: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    as_stored: bool = False,
) -> None:
    """Tokenize full texts, append `end_id` to each and write them to a new directory, sorted by `order` (default: id).

    `tokenizer_file` is a `tokenizers` JSON file and defaults to the byte-level tokenizer in `$TOKENIZER_DIR`.
    With `special_as_text`, special tokens that appear in a text are encoded as ordinary text. Texts are shuffled once,
    and each shuffle partition is written as one file.

    With `as_stored`, nothing is sorted or shuffled, and each input split is written as one file. Documents read from
    a single directory keep its file order, which a plain scan does not guarantee; other inputs keep partition order.

    A null or empty text is encoded as just `end_id`. Duplicate rows are all written. The sort is ascending with nulls
    last, and ties are broken by a hash of the text. Empty input produces an empty manifest.
    """
    if min(sequence_length, batch_sequences) < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "Lengths must be positive, and the end id must be an unsigned 32-bit integer."
        )
    if as_stored and order:
        raise ValueError(
            "Documents are written either in the given order or as they are stored."
        )
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.uint16 if max_token_id < 2**16 else np.uint32
    file_format = _TokenFileFormat(
        sequence_length, batch_sequences, end_id, id_type, special_as_text
    )
    folder = create_output_dir(spark, output_dir)

    valid_text = to_utf8_bytes(make_valid_utf8(col(text).cast("string")))
    columns = [col(doc_id).cast("long").alias("doc_id"), valid_text.alias("text")]
    if as_stored:
        texts = docs.select(*columns, _input_split_name(docs).alias("split"))
    else:
        texts = _sort_globally(
            docs, columns, [*(order or [col(doc_id)]), xxhash64(to_utf8_bytes(text))]
        )
    write_partition = partial(
        _write_files,
        folder=folder,
        definition=spark.sparkContext.broadcast(definition),
        form=file_format,
    )
    files = texts.mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA))

    # An unpartitioned window is safe here: there is only one row per shuffle partition or input split.
    preceding_files = Window.orderBy("split", "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_offsets = {
        f"first_{unit}": coalesce(F.sum(f"{unit}s").over(preceding_files), lit(0))
        for unit in ("sequence", "token")
    }
    files.withColumns(start_offsets).drop("split").write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a directory of token files.

    `start` is the document's global token offset and `n_tokens` its token count, including the end id. `ids` holds the
    token ids as little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    prefix = lit(FileSystem(spark, folder).qualified(folder) + "/")
    files = repartition_for_fanout(
        manifest.select(concat(prefix, "file"), "first_token")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            chain.from_iterable(
                _read_file_documents(*file) for file in batches_to_rows(batches)
            ),
            _DOCUMENTS_SCHEMA,
        )

    return files.toDF("address", "first_token").mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


class TokenSequences(Sequence):
    """Zero-copy random access to a directory's sequences, for a data loader. Local files are memory-mapped.

    Instances can be pickled for the loader's worker processes, each of which then reopens the files.
    """

    def __init__(self, folder: str, max_open_files: int = 64):
        self._arguments = folder, max_open_files
        filesystem, path = resolve_filesystem(f"{folder}/manifest")
        self._files = (
            pq.read_table(path, filesystem=filesystem)
            .sort_by("first_sequence")
            .to_pylist()
        )
        self._reader = lru_cache(max_open_files)(
            lambda name: pa.ipc.open_file(open_file(f"{folder}/{name}"))
        )
        self._length = sum(file["sequences"] for file in self._files)

    def __reduce__(self) -> tuple:
        return type(self), self._arguments

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return read-only views of a sequence's token ids and attention mask."""
        number = range(self._length)[number]
        file = self._files[
            bisect_right(self._files, number, key=lambda file: file["first_sequence"])
            - 1
        ]
        reader = self._reader(file["file"])
        batch_index, row = divmod(
            number - file["first_sequence"],
            int(reader.schema.metadata[b"batch_sequences"]),
        )
        batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )


def _sort_globally(
    docs: DataFrame, columns: Sequence[Column], order: Sequence[Column]
) -> DataFrame:
    """Select `columns` as a single `split`, range-partitioned and sorted ascending by `order`."""
    sort_keys = [key.alias(f"rank_{n}") for n, key in enumerate(order)]
    sort_order = [asc_nulls_last(f"rank_{n}") for n in range(len(order))]
    sorted_docs = (
        docs.select(*columns, *sort_keys)
        .repartitionByRange(*sort_order)
        .sortWithinPartitions(*sort_order)
    )
    return sorted_docs.select("doc_id", "text", lit("").alias("split"))


def _input_split_name(docs: DataFrame) -> Column:
    """Return a name for each row's input split that sorts in the directory's storage order."""
    if len({path.rpartition("/")[0] for path in docs.inputFiles()}) != 1:
        return lit("")
    # Part numbers can exceed five digits, so sort by file name length first.
    file = input_file_name()
    return concat(
        lpad(F.length(file), 5, "0"), file, lpad(input_file_block_start(), 19, "0")
    )


def _write_files(
    texts: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    form: _TokenFileFormat,
) -> Iterator[pa.RecordBatch]:
    """Write one file per split in the task, because Spark packs splits into tasks by size regardless of order."""
    splits = groupby(
        _slice_batches_by_split(texts), key=lambda batch: batch["split"][0].as_py()
    )
    for split_index, (split, batches) in enumerate(splits):
        name = f"tokens-{TaskContext.get().partitionId():08d}-{split_index:04d}.arrow"
        counts = _write_file(
            f"{folder}/{name}", _encode_and_pack(batches, definition, form), form
        )
        yield from rows_to_batches([(split, name, *counts)], _FILES_SCHEMA)
    # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed buffers.
    pa.default_memory_pool().release_unused()


def _slice_batches_by_split(
    texts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in texts:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["split"]).run_ends.to_pylist()]
        ):
            yield batch[start:end]


def _write_file(
    uri: str, batches: Iterator[pa.RecordBatch], form: _TokenFileFormat
) -> tuple[int, int, int]:
    """Write one or more batches to a file and return its sequence, document and token counts."""
    first_batch = next(batches)
    num_sequences = 0
    num_documents = 0
    num_tokens = 0
    schema = first_batch.schema.with_metadata(
        {"batch_sequences": str(form.batch_sequences), "end_id": str(form.end_id)}
    )
    with published(uri) as sink, pa.ipc.new_file(sink, schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            num_sequences += len(batch)
            num_documents += len(batch["doc_ids"].values)
            num_tokens += batch["attention_mask"].values.true_count
    return num_sequences, num_documents, num_tokens


def _encode_and_pack(
    texts: Iterator[pa.RecordBatch], definition: Broadcast, form: _TokenFileFormat
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack their ids into fixed-size batches. The last batch may be partial."""
    tokens_per_batch = form.sequence_length * form.batch_sequences
    ids = np.empty(0, form.id_type)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in texts:
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        for new_ids, new_ends in get_worker_encoder(
            definition, form.special_as_text
        ).encode(batch["text"]):
            ends = np.concatenate(
                [ends, len(ids) + new_ends + np.arange(1, len(new_ends) + 1)]
            )
            ids = np.concatenate(
                [ids, np.insert(new_ids.astype(form.id_type), new_ends, form.end_id)]
            )
            while len(ids) >= tokens_per_batch:
                num_complete = np.searchsorted(ends, tokens_per_batch, side="right")
                yield _build_sequence_batch(
                    ids[:tokens_per_batch],
                    doc_ids[:num_complete],
                    ends[:num_complete],
                    form,
                )
                ids = ids[tokens_per_batch:]
                doc_ids = doc_ids[num_complete:]
                ends = ends[num_complete:] - tokens_per_batch
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, form)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, form: _TokenFileFormat
) -> pa.RecordBatch:
    length = form.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=form.end_id)
    rows, last_positions = np.divmod(ends - 1, length)
    offsets = np.searchsorted(rows, np.arange(len(padded) // length + 1)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                offsets, (last_positions + 1).astype(np.int32)
            ),
        }
    )


def _read_file_documents(uri: str, start: int) -> Iterator[tuple]:
    with open_file(uri) as source:
        reader, pending_chunks = pa.ipc.open_file(source), []
        for batch in map(reader.get_batch, range(reader.num_record_batches)):
            ids = (
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
                .astype("<u4")
            )
            rows = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = (
                rows * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            *final_chunks, remainder = np.split(ids, ends)
            for doc_id, final_chunk in zip(
                batch["doc_ids"].flatten().to_pylist(), final_chunks
            ):
                doc_bytes, pending_chunks = b"".join([*pending_chunks, final_chunk]), []
                yield doc_id, start, len(doc_bytes) // 4, doc_bytes
                start += len(doc_bytes) // 4
            pending_chunks.append(remainder)
