"""Jobs that run the corpus operators with production settings over a data folder.

The folder holds the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id, quality), `benchmark`
(item_id, text), `pages` (page_id, url) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from tillstream.llm.columns import digest, to_utf8_bytes
from tillstream.llm.decontamination import build_benchmark_windows, find_overlap
from tillstream.llm.mixing import MixSpec, levelled_weights
from tillstream.llm.neighbours import VectorIndex, filter_valid_vectors
from tillstream.llm.quality import QualityModel, fit_quality_model
from tillstream.llm.sharding import assign_shards, assign_slots
from tillstream.llm.simhash import cluster_near_duplicates
from tillstream.llm.token_files import read_documents, write_token_files
from tillstream.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillstream.storage.scratch import resolve_output_folder, materialize

MIN_QUALITY = 0.7
END_OF_DOCUMENT_ID = 0
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
NUM_SHARDS = 8
TRAINING_MIX = MixSpec(levelled_weights)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS width,
        unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT row_no, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS word
          FROM passages JOIN windows USING (width, passage))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    windows = build_benchmark_windows(read_table(spark, data_dir, "benchmark"))
    return find_overlap(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), windows
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def is_held_out() -> Column:
    """Return a predicate for the quarter of ids held out from training to evaluate the classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_quality_model(docs_df: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on `docs_df` using the labels in `data_dir`, excluding the holdout set."""
    return fit_quality_model(
        docs_df,
        read_table(docs_df.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label at the `MIN_QUALITY` threshold and holdout flag."""
    docs_df = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs_df, data_dir).score("text")
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def compute_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset and length in a folder of token files, and a checksum of its stored token ids."""
    return read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in id order, then read them back and return their checksums."""
    folder = resolve_output_folder(spark, output_dir, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, END_OF_DOCUMENT_ID
    )
    return compute_token_checksums(spark, folder)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th id, with the search calibration."""
    index = VectorIndex.build(
        filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    )
    queries_df = index.rows.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    calibration = index.calibrate(queries_df, NUM_NEIGHBOURS)
    neighbours_df = index.search(queries_df, NUM_NEIGHBOURS, calibration.leaf_visits)
    return neighbours_df.withColumns(
        {"leaf_visits": lit(calibration.leaf_visits), "recall": lit(calibration.recall)}
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block and slot in the training mix. Documents beyond their source's weight get no slot."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return TRAINING_MIX.schedule(docs_df).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to language models trained on the rule-matched pages."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_chance"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by bytes, co-locating identical texts."""
    size = (length(to_utf8_bytes("text")).cast("long") + 1).alias("size")
    checksum = crc32(to_utf8_bytes("text")).alias("text_crc32")
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = materialize(
        docs_df.select("doc_id", size, checksum, digest("text").alias("text"))
    )
    sharded_df = assign_slots(
        assign_shards(docs_df, col("text"), col("size"), shards=NUM_SHARDS),
        "doc_id",
        "text",
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )
