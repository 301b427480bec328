"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files into a DataFrame.

The ARC files are read twice and payloads are never shuffled. The first pass indexes every record by payload digest,
and an aggregation selects the original for each digest. The second pass streams each ARC file alongside its sorted
list of revisits and writes one WARC file. A record's position depends on the declared lengths of those before it, so
files are not splittable.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_hexdigest

from tillstream.llm import web_records
from tillstream.llm.tasks import (
    rows_to_batches,
    create_output_dir,
    prepare_workers,
    published,
    batches_to_rows,
)
from tillstream.llm.web_records import (
    ArcRecord,
    compute_warc_digest,
    open_archive,
    split_http_response,
    build_warc_member,
)
from tillstream.operators.skew import lookup_join, repartition_for_fanout
from tillstream.storage.scratch import write_table

GZIP_LEVEL = 1

# Values defined by the WARC 1.1 standard.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_TEXT, _LONG = pa.string(), pa.int64()
_RECORD_FIELDS = {
    "record_id": _TEXT,
    "record_type": _TEXT,
    "url": _TEXT,
    "date": _TEXT,
    "payload_digest": _TEXT,
}
_INDEX_SCHEMA = pa.schema(
    {
        "arc_file": _TEXT,
        "offset": _LONG,
        "problem": _TEXT,
        **_RECORD_FIELDS,
        "payload_bytes": _LONG,
        "http_head": _TEXT,
    }
)
_FILES_SCHEMA = pa.schema(
    {
        "arc_file": _TEXT,
        "warc_file": _TEXT,
        "records": _LONG,
        "revisits": _LONG,
        "problems": _LONG,
    }
)
_WARC_SCHEMA = pa.schema(
    {
        "warc_file": _TEXT,
        **_RECORD_FIELDS,
        "refers_to": _TEXT,
        "http_head": _TEXT,
        "payload": pa.binary(),
    }
)
_OUTPUT_HEADER_FIELDS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Payload-Digest",
)


def convert_arc_to_warc(
    spark: SparkSession,
    source_dir: str,
    out: str,
    min_revisit_bytes: int | None = 0,
    precedence: Column | None = None,
    gzip_level: int = GZIP_LEVEL,
) -> DataFrame:
    """Convert the `.arc` and `.arc.gz` files under `source_dir` into a new directory, and return one row per file.

    A version block becomes a warcinfo record, an HTTP or DNS response a response record, and anything else a resource
    record. Record IDs are derived from the file, offset and content, so reruns are byte-identical. HTTP responses with
    identical payloads of at least `min_revisit_bytes` (None disables this) are deduplicated: one is kept and the rest
    become revisit records that refer to it. The original is the first by `precedence`, an expression over the index
    with nulls sorted last, and then by date.

    Two Parquet tables are written next to the WARC files: `index`, with one row per ARC record or `problem` found,
    and `files`, which is written last. Empty payloads are treated like any other, and duplicate records are all
    converted. Truncated records are kept, flagged and never deduplicated. With no input files, the result is empty.
    """
    arc_files = _files(spark, source_dir, "*.{arc,arc.gz}")
    folder = create_output_dir(spark, out)
    index = write_table(
        _map_files(arc_files, _read_arc_index_rows, _INDEX_SCHEMA), f"{folder}/index"
    )

    meets_min_size = (
        lit(False)
        if min_revisit_bytes is None
        else col("payload_bytes") >= min_revisit_bytes
    )
    candidates = index.where(
        (col("http_head") != "") & col("problem").isNull() & meets_min_size
    )
    rank = lit(0) if precedence is None else precedence
    first_record = F.min(
        struct(
            rank.isNull().alias("unranked"),
            rank.alias("rank"),
            "date",
            "record_id",
            "url",
        )
    )
    originals = candidates.groupBy("payload_digest").agg(
        first_record.alias("original"), count("*").alias("copies")
    )
    revisits = (
        lookup_join(candidates, originals.where(col("copies") > 1), ["payload_digest"])
        .where(col("record_id") != col("original.record_id"))
        .select(
            "arc_file", "offset", "original.record_id", "original.url", "original.date"
        )
    )

    # Each file's own row has a null offset, so it sorts before that file's revisits.
    work_items = arc_files.toDF("arc_file").unionByName(
        revisits, allowMissingColumns=True
    )
    sorted_items = repartition_for_fanout(work_items, "arc_file").sortWithinPartitions(
        "arc_file", "offset"
    )
    converted = sorted_items.mapInArrow(
        partial(_convert_files, folder=folder, level=gzip_level),
        from_arrow_schema(_FILES_SCHEMA),
    )
    return write_table(converted, f"{folder}/files")


def read_warc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `source_dir`, one row per record.

    HTTP responses are split into `http_head` and `payload`; for other records the whole block is the payload. A revisit
    has an empty payload, and `refers_to` identifies the original record.
    """
    return _map_files(
        _files(spark, source_dir, "*.{warc,warc.gz}"), _read_warc_rows, _WARC_SCHEMA
    )


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List archive paths. Spark partitions them by file size without reading their contents."""
    prepare_workers(spark)
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def _map_files(
    files: DataFrame, read_rows: Callable[[str], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            chain.from_iterable(
                read_rows(path) for (path,) in batches_to_rows(batches)
            ),
            schema,
        )

    return files.mapInArrow(read_partition, from_arrow_schema(schema))


def _to_warc_fields(
    arc_file: str, record: ArcRecord
) -> tuple[dict[str, str | None], bytes]:
    """Return the WARC header fields for an ARC record, and its HTTP status line and headers if it has any."""
    arc_fields = record.fields
    http_head = b""
    payload = record.content
    scheme = arc_fields["url"].partition(":")[0].lower()
    record_type = {"filedesc": "warcinfo", "dns": "response"}.get(scheme, "resource")
    content_type = (
        arc_fields["content_type"]
        if "/" in arc_fields["content_type"]
        else "application/octet-stream"
    )
    if scheme in ("http", "https") and payload.startswith(b"HTTP/"):
        record_type, content_type, (http_head, payload) = (
            "response",
            _HTTP_RESPONSE_CONTENT_TYPE,
            split_http_response(payload),
        )
    digest = compute_warc_digest(payload)
    is_capture = record_type != "warcinfo"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{arc_file}#{record.offset},{digest}').urn}>",
        "WARC-Date": arc_fields["date"],
        "WARC-Target-URI": (
            arc_fields["url"].replace(" ", "%20") if is_capture else None
        ),
        "WARC-IP-Address": (
            arc_fields["ip"]
            if is_capture and arc_fields["ip"] not in ("-", "0", "0.0.0.0")
            else None
        ),
        "WARC-Payload-Digest": digest if is_capture else None,
        "WARC-Truncated": "unspecified" if record.problem else None,
        "Content-Type": content_type,
    }
    # These three ARC version 2 fields have no WARC equivalent.
    for arc_name, warc_name in (
        ("result_code", "ARC-Result-Code"),
        ("checksum", "ARC-Checksum"),
        ("location", "ARC-Location"),
    ):
        if arc_fields.get(arc_name, "-") != "-":
            fields[warc_name] = arc_fields[arc_name]
    return fields, http_head


def _read_arc_index_rows(arc_file: str) -> Iterator[tuple]:
    with open_archive(arc_file) as stream:
        for record in web_records.read_arc_records(stream):
            fields, http_head = (
                _to_warc_fields(arc_file, record) if record.fields else ({}, b"")
            )
            header_values, payload_bytes = map(fields.get, _OUTPUT_HEADER_FIELDS), len(
                record.content
            ) - len(http_head)
            yield arc_file, record.offset, record.problem, *header_values, payload_bytes, http_head.decode(
                "latin-1"
            )


def _convert_files(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for arc_file, rows in groupby(batches_to_rows(batches), itemgetter(0)):
        revisits = (row[1:] for row in rows if row[1] is not None)
        yield from rows_to_batches(
            [_convert_file(arc_file, revisits, folder, level)], _FILES_SCHEMA
        )


def _convert_file(
    arc_file: str, revisits: Iterator[tuple], folder: str, level: int
) -> tuple:
    stem = arc_file.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    warc_name = f"{stem}-{xxh64_hexdigest(arc_file.encode())}.warc.gz"
    revisit = next(revisits, None)
    warcinfo_id = None
    record_count = 0
    revisit_count = 0
    problem_count = 0
    with open_archive(arc_file) as stream, published(f"{folder}/{warc_name}") as sink:
        for record in web_records.read_arc_records(stream):
            problem_count += record.problem is not None
            if not record.fields:
                continue
            (fields, http_head), block = (
                _to_warc_fields(arc_file, record),
                record.content,
            )
            if fields["WARC-Type"] == "warcinfo":
                warcinfo_id, fields["WARC-Filename"] = fields[
                    "WARC-Record-ID"
                ], web_records.escape_control_chars(warc_name)
            else:
                fields["WARC-Warcinfo-ID"] = warcinfo_id
            if revisit and revisit[0] == record.offset:
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                    "WARC-Truncated": "length",
                }
                fields |= zip(
                    (
                        "WARC-Refers-To",
                        "WARC-Refers-To-Target-URI",
                        "WARC-Refers-To-Date",
                    ),
                    revisit[1:],
                )
                block, revisit, revisit_count = (
                    http_head,
                    next(revisits, None),
                    revisit_count + 1,
                )
            sink.write(build_warc_member(fields, block, level))
            record_count += 1
    return arc_file, warc_name, record_count, revisit_count, problem_count


def _read_warc_rows(warc_file: str) -> Iterator[tuple]:
    field_names = [name.lower() for name in (*_OUTPUT_HEADER_FIELDS, "WARC-Refers-To")]
    with open_archive(warc_file) as stream:
        for fields, block in web_records.read_warc_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = split_http_response(block) if is_http else (b"", block)
            yield warc_file, *map(fields.get, field_names), http_head.decode(
                "latin-1"
            ), payload
