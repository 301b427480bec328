"""Round-trip tests for ARC-to-WARC conversion, using synthetic crawls and simulated corruption."""

import base64
import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.compare import assert_rows_equal
from tillstream.llm.web_archives import convert_arc_to_warc, read_warc
from tillstream.llm.web_records import read_arc_records, read_warc_records

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
RECORD_LIKE_PAYLOAD = b"\nhttp://inner.invalid/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = " 302 0fa1 http://moved.invalid/ 77 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL and so on\n".encode(),
        content_type="text/plain",
    )


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def members(path):
    """Yield the WARC header fields and content block of each gzip member, without using the reader under test."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in lines), body[:-4]
        remaining = decompressor.unused_data


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from([1, 2]),
    st.lists(st.binary(max_size=30) | st.just(RECORD_LIKE_PAYLOAD), max_size=5),
)
def test_declared_length_determines_record_boundaries(version, contents):
    arc_bytes = make_version_block(version) + b"".join(
        make_arc_record(version, "http://a.invalid/a b 1", content)
        for content in contents
    )
    _, *records = read_arc_records(io.BytesIO(arc_bytes))
    assert [record.content for record in records] == contents
    assert all(record.fields["url"] == "http://a.invalid/a b 1" for record in records)
    assert all(
        record.fields["content_type"] == "text/html" and not record.problem
        for record in records
    )


def test_reports_corruption_without_losing_valid_records():
    valid_record = make_arc_record(1, "http://a.invalid/", b"good")
    bad_date_record = make_arc_record(
        1, "http://b.invalid/", b"x\ny", date="19961399000000"
    )
    arc_bytes = valid_record + bad_date_record + valid_record + valid_record[:-3]
    results = [
        (record.content, record.problem)
        for record in read_arc_records(io.BytesIO(arc_bytes))
    ]
    assert results == [
        (b"good", None),
        (b"", "bad header line"),
        (b"good", None),
        (b"go", "truncated"),
    ]

    truncated_gzip = gzip.GzipFile(
        fileobj=io.BytesIO(
            gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
        )
    )
    assert [record.problem for record in read_arc_records(truncated_gzip)] == [
        None,
        "broken compression",
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(
            read_warc_records(io.BytesIO(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort"))
        )


@pytest.fixture
def crawl(folder):
    v1_records = [
        make_version_block(1),
        make_arc_record(
            1, "http://late.invalid/", HTTP_HEADERS + b"same", date="19990101000000"
        ),
        make_arc_record(
            1,
            "dns:a.invalid",
            b"192.0.2.1",
            date="199611041421",
            content_type="text/dns",
        ),
        make_arc_record(1, "ftp://a.invalid/read me", b"same", content_type="no-type"),
        make_arc_record(1, "http://empty.invalid/", HTTP_HEADERS),
        make_arc_record(1, "http://empty.invalid/", HTTP_HEADERS),
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record(2, "http://early.invalid/é", HTTP_HEADERS + b"same"),
    ]
    large_records = [
        make_version_block(2),
        make_arc_record(
            2, "https://big.invalid/", HTTP_HEADERS + RECORD_LIKE_PAYLOAD * 50_000
        ),
    ]
    (folder / "sub folder").mkdir()
    (folder / "a.arc").write_bytes(
        b"".join(v1_records)
        + b"junk\n"
        + make_arc_record(1, "http://cut.invalid/", HTTP_HEADERS + b"same+")[:-2]
    )
    (folder / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (folder / "sub folder" / "a.arc.gz").write_bytes(
        gzip.compress(b"".join(large_records))
    )
    return str(folder)


def test_converts_every_record_and_deduplicates_payloads(either_spark, crawl, root):
    file_stats_df = convert_arc_to_warc(either_spark, crawl, root)
    assert_rows_equal(
        file_stats_df.select("records", "revisits", "problems"),
        [(7, 2, 2), (2, 0, 0), (2, 0, 0)],
    )
    records_df = read_warc(either_spark, root).filter("record_type != 'warcinfo'")
    crawl_date = "1996-11-04T14:21:03Z"
    assert_rows_equal(
        records_df.select("record_type", "url", "date", "payload"),
        [
            ("revisit", "http://late.invalid/", "1999-01-01T00:00:00Z", b""),
            ("response", "dns:a.invalid", "1996-11-04T14:21:00Z", b"192.0.2.1"),
            ("resource", "ftp://a.invalid/read%20me", crawl_date, b"same"),
            ("response", "http://empty.invalid/", crawl_date, b""),
            ("revisit", "http://empty.invalid/", crawl_date, b""),
            ("response", "http://cut.invalid/", crawl_date, b"same"),
            ("response", "http://early.invalid/é", crawl_date, b"same"),
            (
                "response",
                "https://big.invalid/",
                crawl_date,
                RECORD_LIKE_PAYLOAD * 50_000,
            ),
        ],
    )

    written_records = [
        member for path in Path(root).glob("*.warc.gz") for member in members(path)
    ]
    assert len({fields["WARC-Record-ID"] for fields, _ in written_records}) == 11
    assert all(
        (fields["WARC-Block-Digest"], fields["Content-Length"])
        == (sha1_digest(block), str(len(block)))
        for fields, block in written_records
    )
    fields_by_url = {
        fields.get("WARC-Target-URI"): fields for fields, _ in written_records
    }
    original = fields_by_url["http://early.invalid/é"]
    revisit = fields_by_url["http://late.invalid/"]
    assert (
        revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
        and revisit["WARC-Refers-To-Date"] == crawl_date
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == original["WARC-Payload-Digest"]
        == sha1_digest(b"same")
    )
    assert (
        original["ARC-Location"] == "http://moved.invalid/"
        and "WARC-Truncated" in fields_by_url["http://cut.invalid/"]
    )


@pytest.mark.parametrize(
    ("least", "revisits"), [(1, ["http://early.invalid/é"]), (5, []), (None, [])]
)
def test_deduplication_threshold_and_precedence_are_configurable(
    spark, crawl, root, least, revisits
):
    convert_arc_to_warc(
        spark, crawl, root, least, precedence=when(col("url").contains("late"), 1)
    )
    assert_rows_equal(
        read_warc(spark, root).filter("record_type = 'revisit'").select("url"),
        zip(revisits),
    )


def test_conversion_is_deterministic(spark, crawl, tmp_path):
    outputs = []
    for output_dir in (tmp_path / "one", tmp_path / "two"):
        convert_arc_to_warc(spark, crawl, str(output_dir))
        outputs.append(
            {path.name: path.read_bytes() for path in output_dir.glob("*.warc.gz")}
        )
    assert outputs[0] == outputs[1]


def test_empty_input_directory_produces_no_records(spark, folder, root):
    assert (
        convert_arc_to_warc(spark, str(folder), root).collect()
        == read_warc(spark, root).collect()
        == []
    )
