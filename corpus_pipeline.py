"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, source mixing and tokenisation.

Each stage consumes the output of the previous one. All but the last return a subset of their input rows unchanged,
including any extra columns. Null text is treated as empty, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import build_benchmark_windows, drop_contaminated
from tillstream.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIN_QUALITY,
    TRAINING_MIX,
    train_quality_model,
    read_table,
    compute_token_checksums,
)
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.token_files import write_token_files
from tillstream.storage.scratch import resolve_output_folder, scratch_scope, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop documents scoring below `MIN_QUALITY`."""
    return docs.filter(train_quality_model(docs, sf_dir).score("text") >= MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping a single row with the smallest id from each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark table in `sf_dir`."""
    return drop_contaminated(
        docs, build_benchmark_windows(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources to their target weights and interleave the documents in training order."""
    return TRAINING_MIX.interleave(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write token files in the documents' stored order and return each document's position in them."""
    output_dir = resolve_output_folder(spark, out, "tokens")
    write_token_files(docs, output_dir, END_OF_DOCUMENT_ID, as_stored=True)
    return compute_token_checksums(spark, output_dir)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing one Parquet table per stage and `tokens` under `out`."""
    output_dir = resolve_output_folder(spark, out, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"out": f"{output_dir}/tokens"} if stage is write_tokens else {}
        with scratch_scope():
            docs = write_table(
                stage(spark, docs, sf_dir, **options), f"{output_dir}/{name}"
            )
    return docs
