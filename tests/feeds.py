"""Builders for small test feeds. All clients, products and malformed lines are synthetic."""

import itertools
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.layouts import COMMON_FIELDS, LAYOUTS, V1, V2, Layout
from tillstream.sources.feeds import LINES_SCHEMA, orders_schema

NAN, INF = float("nan"), float("inf")

_line_numbers = itertools.count(1)


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_order(
    order_id: int | None = 1, landed: str = "2024-03-01T12:00", **fields
) -> dict:
    """Build a valid order using the common field names. Each call gets a higher line number in the day's file."""
    return {
        "order_id": order_id,
        "client_id": "K1",
        "client_name": "Ada Stone",
        "product_id": "X1",
        "product_name": "Drill",
        "quantity": 1,
        "unit_price": 10.0,
        "total_amount": 10.0,
        "order_date": landed[:10],
        "status": "Completed",
        "file_name": f"{landed[:10]}.csv",
        "line_no": next(_line_numbers),
        "landed_at": utc_timestamp(landed),
    } | fields


def make_landing_rows(
    file_name: str, lines: Iterable[str], landed: str = "2024-03-01T12:00"
) -> list[dict]:
    """Build the landing table rows for one file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": utc_timestamp(landed),
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def csv_header(layout: Layout) -> str:
    return ",".join(layout.fields)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_orders_table(rows: Iterable[Mapping], layout: Layout = V2) -> pa.Table:
    column_mapping = {name: layout.own_name(name) for name in COMMON_FIELDS}
    renamed_rows = (
        {column_mapping.get(name, name): value for name, value in row.items()}
        for row in rows
    )
    return make_arrow_table(renamed_rows, orders_schema(layout))


def make_orders_df(
    spark: SparkSession, rows: Iterable[Mapping], layout: Layout = V2
) -> DataFrame:
    return spark.createDataFrame(make_orders_table(rows, layout), orders_schema(layout))


def make_lines_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, LINES_SCHEMA), LINES_SCHEMA)


def write_data_dir(
    folder: Path,
    orders_v1: Sequence[Mapping] = (),
    orders_v2: Sequence[Mapping] = (),
    landing_v1: Sequence[Mapping] = (),
    landing_v2: Sequence[Mapping] = (),
) -> str:
    """Write the four feeds as Parquet and return the data directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_orders_table(orders_v1, V1), folder / "orders_v1.parquet")
    pq.write_table(make_orders_table(orders_v2, V2), folder / "orders_v2.parquet")
    pq.write_table(
        make_arrow_table(landing_v1, LINES_SCHEMA), folder / "landing_v1.parquet"
    )
    pq.write_table(
        make_arrow_table(landing_v2, LINES_SCHEMA), folder / "landing_v2.parquet"
    )
    return str(folder)


class StreamSource:
    """A file stream source for tests: writes batches of rows to a directory and exposes a stream that reads it."""

    def __init__(self, spark: SparkSession, folder: Path, layout: Layout = V2):
        folder.mkdir(parents=True)
        self._folder = folder
        self._layout = layout
        self._numbers = itertools.count()
        self.stream = spark.readStream.schema(orders_schema(layout)).parquet(
            str(folder)
        )

    def deliver(self, *rows: Mapping) -> DataFrame:
        pq.write_table(
            make_orders_table(rows, self._layout),
            self._folder / f"{next(self._numbers)}.parquet",
        )
        return self.stream


def write_edge_case_data_dir(folder: Path, seed: int = 1) -> str:
    """Write feeds with nulls, ties, duplicates, extreme values and hot keys that hold a third of the rows."""
    rng = random.Random(seed)
    return write_data_dir(
        folder,
        _generate_edge_case_orders(rng, 500),
        _generate_edge_case_orders(rng, 1500),
        *[_generate_edge_case_files(rng, layout) for layout in LAYOUTS],
    )


def _generate_edge_case_orders(rng: random.Random, count: int) -> list[dict]:
    def sample_value(
        hot_value: object,
        normal_values: Sequence,
        edge_values: Sequence,
        edge_rate: float = 0.08,
    ) -> object:
        draw = rng.random()
        return (
            hot_value
            if draw < 1 / 3
            else rng.choice(edge_values if draw > 1 - edge_rate else normal_values)
        )

    # Timestamps at and around the boundaries of years, loads, DST transitions and the jobs' waiting periods.
    boundary_dates = [
        "2023-03-20",
        "2023-10-25",
        "2023-12-30",
        "2024-01-01",
        "2024-06-29",
        "2024-09-24",
        "2024-12-20",
    ]
    hour_offsets = [0, 0, 24, 48, 96, 168, 192, 336]
    timestamps = [
        utc_timestamp(boundary)
        + timedelta(hours=offset, microseconds=rng.choice([0, 0, -1, 1]))
        for boundary in boundary_dates
        for offset in hour_offsets
    ]
    files = [
        (f"{rng.choice('aBéz😀')}{i}.csv", timestamp)
        for i, timestamp in enumerate(timestamps)
    ]

    rows = []
    for line_no in rng.sample(range(1, 10 * count), count):
        file_name, landed_at = sample_value(
            files[20], files, [(files[3][0], timestamps[30])], edge_rate=0.01
        )
        order_date = landed_at.date() - timedelta(
            days=rng.choice([0, 0, 0, 1, 7, 8, -1, 365])
        )
        product = rng.randrange(40)
        quantity = sample_value(1, [2, 3, 5], [None, 0, -2, 2**31 - 1])
        price = sample_value(
            10.0,
            [2.5, 12.75, 40.0, 50.0, 300.0],
            [None, 0.0, -0.0, -3.0, NAN, INF],
            edge_rate=0.03,
        )
        row = {
            "order_id": sample_value(
                7, range(-5, 400), [None, None, None, -(2**63), 2**63 - 1]
            ),
            "client_id": sample_value(
                "K1", [f"K{n}" for n in range(30)], [None, "", "  ", " k1 ", "Ｋ", "😀"]
            ),
            "client_name": sample_value(
                "Ada Stone",
                ["Ben Reed", "Cy Moss", " Ada Stone "],
                [None, "", " ", "Zoé"],
            ),
            "product_id": sample_value(
                "X1", [f"X{product}"], [None, "", " x1", "x2 ", "😀"]
            ),
            "product_name": rng.choice(
                [
                    f"Tool {product // 3}",
                    f"TOOL  {product // 3} ",
                    f'Pipe {product}", hex',
                ]
            ),
            "quantity": quantity,
            "unit_price": price,
            "total_amount": sample_value(
                10.0,
                [
                    100.0,
                    100.005,
                    0.125,
                    0.001,
                    2.675,
                    -20.0,
                    900.0,
                    min(quantity or 0, 9) * 12.75,
                ],
                [None, None, None, 0.0, -0.0, NAN, INF, -INF, 2.0**55],
                edge_rate=0.02,
            ),
            "order_date": sample_value(
                order_date.isoformat(),
                [order_date.isoformat()],
                [
                    None,
                    "",
                    "2024-02-30",
                    "2024-1-5",
                    " 2024-01-05",
                    "2024-01-05\n",
                    "1970-01-01",
                    "2034-05-01",
                ],
            ),
            "status": sample_value(
                "Pending",
                ["Completed", "Pending", "Cancelled", "On hold"],
                [None, " ", " COMPLETED"],
            ),
        }
        if row["product_id"] != f"X{product}":
            row["product_name"] = rng.choice(
                ["Drill", "Drill", None, " ", "Größe \\ 3"]
            )
        if rows and rng.random() < 0.15:
            row = rng.choice([rows[0], rng.choice(rows)])
        rows.append(
            row | {"file_name": file_name, "line_no": line_no, "landed_at": landed_at}
        )
    return rows


def _generate_edge_case_files(rng: random.Random, layout: Layout) -> list[dict]:
    other_layout = V1 if layout is V2 else V2
    text_values = [
        "K1",
        "",
        '""',
        'Pipe 3"',
        '"Pipe 3"""',
        '"Nut, hex"',
        " spaced ",
        "a\\b",
        '"a\\"',
        "Größe",
        'x""y',
    ]
    values_by_column = {
        "order_id": [
            "1",
            "22",
            "+3",
            "-4",
            "",
            "#5",
            "1.0",
            "9223372036854775808",
            '"6"',
        ],
        "quantity": ["1", "2", "007", "", "3.0", "two", "2147483648", "٣"],
        "order_date": ["2024-01-05", "2024-02-29", "2023-02-29", "", "05/01/2024"],
    }
    amount_values = [
        "10",
        "100.00",
        "100.01",
        ".5",
        "7.",
        "-1e3",
        "",
        "n/a",
        '"1,5"',
        "12d",
        "0x1p3",
        "€5",
    ]
    values_by_column |= dict.fromkeys(
        ["price", "total", "unit_price", "total_amount"], amount_values
    )

    def generate_line(columns: Sequence[str]) -> str:
        fields = [
            rng.choice(values_by_column.get(name, text_values)) for name in columns
        ]
        malformed_rows = [
            fields[:4],
            [*fields, ""],
            [*fields, "x", "y"],
            [""],
            ["   "],
            columns,
            [""] * 9,
            ["1;2;3"],
        ]
        return ",".join(rng.choice(malformed_rows) if rng.random() < 0.2 else fields)

    def generate_file(
        name: str,
        header_lines: list[str],
        columns: Sequence[str] = layout.fields,
        num_rows: int = 15,
    ) -> list[dict]:
        landed = rng.choice(
            ["2023-12-31T23:59", "2024-01-01T00:00", "2024-06-01T00:00"]
        )
        return make_landing_rows(
            name,
            header_lines + [generate_line(columns) for _ in range(num_rows)],
            landed,
        )

    swapped_columns = [
        *layout.fields[:4],
        layout.fields[5],
        layout.fields[4],
        *layout.fields[6:],
    ]
    files = [
        generate_file("plain.csv", [csv_header(layout)], num_rows=120),
        generate_file(
            "marked.csv", ["\N{ZERO WIDTH NO-BREAK SPACE}" + csv_header(layout)]
        ),
        generate_file("late header.csv", ["", "  ", csv_header(layout)]),
        generate_file("CAPITALS.CSV", [csv_header(layout).upper().replace(",", ", ")]),
        generate_file(
            "quoted+é%20.csv", [",".join(f'"{name}"' for name in layout.fields)]
        ),
        generate_file(
            "../other[1]*.csv", [csv_header(other_layout)], other_layout.fields
        ),
        generate_file("swapped=1:2.csv", [",".join(swapped_columns)], swapped_columns),
        generate_file(
            "backwards.csv~1",
            [",".join(other_layout.fields[::-1])],
            other_layout.fields[::-1],
        ),
        generate_file("headless.csv.gz", []),
        generate_file("tenth.csv", [csv_header(layout) + ","]),
        generate_file("only-header.csv", [csv_header(layout)], num_rows=0),
        generate_file("blank.csv", ["", " "], num_rows=0),
        generate_file("_upload=1.csv", [csv_header(layout)]),
        generate_file(".upload.csv", [csv_header(layout)]),
    ]
    lines = [row for rows in files for row in rows]
    rng.shuffle(lines)
    return lines
