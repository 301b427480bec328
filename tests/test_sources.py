"""Test source reading, file landing, capture and replay. The malformed lines and unusual file names are synthetic."""

import csv
import os
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, run_duckdb_sql, to_tuples
from tests.crashes import drop_last_commit
from tests.feeds import (
    utc_timestamp,
    make_landing_rows,
    csv_header,
    make_lines_df,
    make_order,
    make_orders_df,
    write_data_dir,
)
from tillstream.definitions import load_sql_definitions
from tillstream.functions.csv import split_fields
from tillstream.layouts import V1, V2
from tillstream.session import session_settings
from tillstream.sources.feeds import read_lines, read_orders, stream_orders
from tillstream.sources.folders import read_folder, watch_text, write_folder
from tillstream.sources.replay import Landing, replay
from tillstream.streaming.capture import FeedCapture, capture_landed_files
from tillstream.streaming.ingest import OrderArchive, stream_archive_input
from tillstream.streaming.upserts import ClientTotals

TEXT_STRATEGY = st.text(alphabet=' ,"\\#;ab1é😀', max_size=6)
NUMBER_STRATEGY = st.text(alphabet="0123456789+-.eEd", max_size=4) | st.integers(
    -(2**64), 2**64
).map(str)


@st.composite
def csv_lines(draw):
    """Generate a list of fields and a CSV line that encodes them."""
    fields = draw(st.lists(TEXT_STRATEGY | NUMBER_STRATEGY, min_size=2, max_size=11))

    def encode_field(field):
        needs_quotes = "," in field or field.startswith('"')
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quotes or draw(st.booleans())
            else field
        )

    return fields, ",".join(map(encode_field, fields))


def to_expected_v2_row(fields):
    def parse_int(text, bits):
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits
            else None
        )

    def parse_double(text):
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            else None
        )

    padded = (fields + [""] * 9)[:9]
    numeric_values = {
        0: parse_int(padded[0], 63),
        4: parse_int(padded[4], 31),
        5: parse_double(padded[5]),
        6: parse_double(padded[6]),
    }
    return tuple(
        numeric_values.get(position, field or None)
        for position, field in enumerate(padded)
    )


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(csv_lines(), min_size=20, max_size=40))
def test_read_folder_and_split_fields_round_trip_csv_lines(
    spark, tmp_path_factory, cases
):
    lines = [line for _, line in cases]
    fields_df = (
        make_lines_df(spark, make_landing_rows("a.csv", lines))
        .orderBy("line_no")
        .select(split_fields(col("line_text")))
    )
    assert [fields for (fields,) in to_tuples(fields_df)] == [
        fields for fields, _ in cases
    ]

    folder = tmp_path_factory.mktemp("csv")
    (folder / "a.csv").write_text("\n".join([csv_header(V2), *lines]), encoding="utf-8")
    assert_rows_equal(
        read_folder(spark, str(folder), V2),
        [to_expected_v2_row(fields) for fields, _ in cases],
    )


def test_long_fields_are_not_truncated(spark, folder):
    name = 'long, "quoted" ' * 20_000
    line = '1,K1,X1,"' + name.replace('"', '""') + '",1,1,1,2024-01-01,Completed'
    (folder / "a.csv").write_text(f"{csv_header(V2)}\n{line}")
    assert read_folder(spark, str(folder), V2).first().product_name == name
    assert (
        make_lines_df(spark, make_landing_rows("a", [line]))
        .select(split_fields(col("line_text")))
        .first()[0][3]
        == name
    )


def test_line_with_any_field_count_yields_one_row(spark, folder):
    line = '1,K1,X1,"Nut, hex",2,3,6,2024-01-01,Pending'
    (folder / "a.csv").write_text(
        "\n".join(
            [csv_header(V2) + "," * 21_000, line + ',"x"' * 21_000, "," * 21_000, line]
        )
    )
    expected_row = (1, "K1", "X1", "Nut, hex", 2, 3.0, 6.0, "2024-01-01", "Pending")
    assert_rows_equal(
        read_folder(spark, str(folder), V2), [expected_row, (None,) * 9, expected_row]
    )


def test_hidden_files_blank_lines_and_first_lines_are_skipped(spark, folder):
    for name in ("_a.csv", ".b.csv", "_c=1.csv"):
        (folder / name).write_text(f"{csv_header(V1)}\n1")
    (folder / "padded.csv").write_text(f"\n  \n{csv_header(V1)}\n\n2\n   \n")
    (folder / "headless.csv").write_text("3\n4")
    assert_rows_equal(
        read_folder(spark, str(folder), V1).select("order_id"), [(2,), (4,)]
    )


def test_written_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    names = [
        "Nut, hex",
        'Pipe 3"',
        '"Best"',
        "  spaced  ",
        "back\\slash\\",
        "Größe 😀",
        " ",
        None,
    ]
    orders_df = make_orders_df(
        spark,
        [
            make_order(n, product_name=name, total_amount=1e21)
            for n, name in enumerate(names)
        ],
    )
    write_folder(orders_df, str(tmp_path / "csv"), V2)

    assert_rows_equal(
        read_folder(spark, str(tmp_path / "csv"), V2),
        to_tuples(orders_df.select(*V2.fields)),
    )
    files = [
        file.read_text(encoding="utf-8").splitlines()
        for file in (tmp_path / "csv").glob("part-*.csv")
    ]
    parsed_names = [
        row["product_name"] for lines in files for row in csv.DictReader(lines)
    ]
    assert sorted(parsed_names) == sorted(name or "" for name in names)


def test_landing_restores_files_with_original_names(spark, folder):
    files = {
        "a.csv": ["", csv_header(V1), *map(str, range(500))],
        "_b.csv": ["x"],
        "c.csv": [" spaced ", "é"],
    }
    rows = [
        row for name, lines in files.items() for row in make_landing_rows(name, lines)
    ]
    Landing(make_lines_df(spark, rows[::-1]).repartition(4), str(folder)).land()
    landed_files = {
        file.name: file.read_text(encoding="utf-8").splitlines()
        for file in folder.glob("[!.]*")
    }
    assert landed_files == files


def test_landing_prevents_path_traversal_and_overwrites(spark, folder, tmp_path):
    rows = [
        row
        for name in ("../up.csv", "/abs.csv", "..", "", "a.csv")
        for row in make_landing_rows(name, ["h", "1"])
    ]
    Landing(make_lines_df(spark, rows), str(folder)).land()
    assert os.listdir(tmp_path) == ["landing"]
    Landing(
        make_lines_df(spark, make_landing_rows("a.csv", ["other"])), str(folder)
    ).land()
    assert (folder / "a.csv").read_text() == "h\n1\n"


def test_landing_splits_large_file_into_parts_that_read_back_as_one_file(spark):
    lines = [""] * 12 + [csv_header(V2), *[f"{n},K1" for n in range(45)]]
    landing = Landing(
        make_lines_df(spark, make_landing_rows("long.csv", lines)), part_lines=10
    )
    orders_df = read_folder(
        spark, landing.land(), V2, file_column="source_file"
    ).select("order_id", "source_file")
    assert len(list(Path(landing.folder).glob("[!.]*"))) == 6
    assert_rows_equal(
        landing.with_true_name(orders_df, "source_file"),
        [(n, "long.csv") for n in range(45)],
    )


def test_capture_restores_original_file_name_line_number_and_landing_time(spark, root):
    lines = [csv_header(V2), *[f"{n},K1" if n % 8 else "" for n in range(25)]]
    landing_dates = {
        "big.csv": "2023-01-05",
        "my orders.csv": "2023-02-06",
        "x.txt": "2024-03-07",
        "é" * 200: "2024-04-08",
    }
    lines_df = make_lines_df(
        spark,
        [
            row
            for name, landed_at in landing_dates.items()
            for row in make_landing_rows(name, lines, landed_at)
        ],
    )
    landing = Landing(lines_df, part_lines=10)
    assert_rows_equal(
        FeedCapture(spark, V2, root, landing)
        .run(watch_text(spark, landing.land()))
        .result(),
        to_tuples(lines_df),
    )


def test_archive_preserves_live_file_names(spark, folder):
    for name in ("a.csv", "a.csv~1"):
        (folder / name).write_text(f"{csv_header(V2)}\n1")
    archive_df = (
        OrderArchive(spark)
        .run(stream_archive_input(spark, dict.fromkeys([V1, V2], str(folder))))
        .result()
    )
    assert_rows_equal(
        archive_df.select("source_file").distinct(), [("a.csv",), ("a.csv~1",)]
    )


def test_landing_by_period_resumes_from_last_started_period(spark, folder):
    files = [
        make_landing_rows(f"{year}.csv", ["header"], f"{year}-05-01")
        for year in (2021, 2022, 2023)
    ]
    lines_df = make_lines_df(spark, [row for rows in files for row in rows])
    interrupted_run = Landing(lines_df, str(folder)).land_by("year")
    assert [
        next(interrupted_run).year,
        next(interrupted_run).year,
        len(list(folder.glob("2*"))),
    ] == [2021, 2022, 2]
    assert list(Landing(lines_df, str(folder)).land_by("year")) == [
        utc_timestamp("2022-01-01").date(),
        utc_timestamp("2023-01-01").date(),
    ]


def test_capture_assigns_line_numbers_across_file_splits(spark, folder, root):
    files = {
        "big file+1.csv": [csv_header(V1), "", *[f"{n},K{n}" for n in range(3000)]],
        "b.csv": [csv_header(V1), "-1"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        for name, lines in files.items():
            (folder / name).write_text("\n".join(lines))
            FeedCapture(spark, V1, root).run(watch_text(spark, str(folder)))
        drop_last_commit(root)
        captured_df = (
            FeedCapture(spark, V1, root).run(watch_text(spark, str(folder))).result()
        )

    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(captured_df.drop("landed_at"), expected)
    orders_df = read_orders(spark, root, V1).select("order_id", "line_no")
    assert_rows_equal(orders_df, [(-1, 2), *[(n, n + 3) for n in range(3000)]])


def test_sample_data_round_trips_through_landing_and_capture(spark, sample_dir, root):
    orders_df = capture_landed_files(spark, sample_dir, root)
    visible_lines_sql = "SELECT file_name, line_no, ltrim(line_text, chr(65279)) FROM landing_v2 WHERE file_name[1] NOT IN '_.'"
    assert_rows_equal(
        read_lines(spark, root, V2).drop("landed_at"),
        to_tuples(run_duckdb_sql(sample_dir, visible_lines_sql)),
    )
    expected = run_duckdb_sql(sample_dir, load_sql_definitions()["raw_orders_v2"])
    assert_rows_equal(
        orders_df.filter("layout = 2").select(*V2.fields), to_tuples(expected)
    )


def test_streaming_single_parquet_file_ignores_sibling_files(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "my data",
        orders_v1=[make_order(1)],
        orders_v2=[make_order(2), make_order(3)],
    )
    assert_rows_equal(
        ClientTotals(spark)
        .run(stream_orders(spark, data_dir, V2))
        .result()
        .select("order_count"),
        [(2,)],
    )


def test_backfill_resumes_after_interruption_and_is_idempotent(spark, root):
    orders_df = make_orders_df(
        spark,
        [
            make_order(n, f"{year}-12-31T23:59")
            for n, year in enumerate([2021, 2022, 2023])
        ],
    )
    period_streams = replay(orders_df, "year", f"{root}/backfill")
    ClientTotals(spark, root).run(next(period_streams))
    next(period_streams)

    for _ in range(2):
        changes_df = ClientTotals(spark, root).backfill(orders_df).changes()
        assert_rows_equal(
            changes_df.select("batch_id", "order_count"), [(0, 1), (1, 2), (2, 3)]
        )


def test_backfill_picks_up_new_rows_in_already_processed_period(spark, root):
    january_orders = [make_order(1, "2024-01-10")]
    ClientTotals(spark, root).backfill(make_orders_df(spark, january_orders))
    updated_df = make_orders_df(
        spark,
        [*january_orders, make_order(1, "2024-01-10"), make_order(2, "2024-03-01")],
    )
    assert_rows_equal(
        ClientTotals(spark, root).backfill(updated_df).result().select("order_count"),
        [(3,)],
    )


def test_backfill_rejects_unknown_period(spark, root):
    with pytest.raises(ValueError, match="period"):
        ClientTotals(spark, root).backfill(make_orders_df(spark, []), "fortnight")
