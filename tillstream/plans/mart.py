"""A star-schema sales mart: one fact per order, and client, product and date dimensions with stable surrogate keys."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    day,
    lit,
    max_by,
    month,
    posexplode,
    quarter,
    struct,
    weekday,
    when,
    year,
)

from tillstream.functions.dates import order_day
from tillstream.functions.text import code_key, name_key, trimmed
from tillstream.layouts import COMMON_FIELDS, COMMON_SCHEMA
from tillstream.operators.running import running, sum_preceding
from tillstream.operators.skew import lookup_join, split_by_bloom_filter
from tillstream.operators.unify import union_all
from tillstream.operators.versions import ARRIVAL_TYPE, with_arrival
from tillstream.sources.feeds import read_unified_orders
from tillstream.storage.scratch import resolve_output_folder, scratch_scope, materialize
from tillstream.storage.tables import BatchTable, MergeOnReadTable, upsert_by
from tillstream.streaming.state import KeyedStateStore

UNKNOWN_MEMBER_KEY = 0


class SalesMart:
    """Fact and dimension tables under `root`, populated by numbered incremental loads, oldest first.

    A load reads the tables as of the previous load and writes only the affected orders and dimension members.
    Readers see only loads committed to `loads`. The commit comes last, after the facts pass validation, so a failed
    load can be retried. Each dimension has one member with `UNKNOWN_MEMBER_KEY`, for facts with a null natural key.
    """

    _FACTS = """
        order_id bigint, layout int, client_key bigint, product_key bigint, date_key bigint,
        quantity int, total_amount double, status string
    """
    _DIMENSIONS = {
        "client": f"client_key bigint, client_id string, client_name string, named_at {ARRIVAL_TYPE}",
        "product": "product_key bigint, product_name string",
        "date": "date_key bigint, order_day date, year int, quarter int, month int, weekday int",
    }

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = KeyedStateStore(
            spark,
            f"{root}/versions",
            f"layout int, {COMMON_SCHEMA}, arrival {ARRIVAL_TYPE}",
            key="order_id",
            summarise=lambda df: df.groupBy(*COMMON_FIELDS, "layout").agg(
                F.min("arrival").alias("arrival")
            ),
            in_bulk=True,
        )
        self._facts = MergeOnReadTable(
            spark, f"{root}/facts", self._FACTS, _newest_facts
        )
        self._dimensions = {
            name: MergeOnReadTable(
                spark, f"{root}/{name}s", schema, upsert_by(f"{name}_key")
            )
            for name, schema in self._DIMENSIONS.items()
        }
        self.loads = BatchTable(spark, f"{root}/loads", "facts_written bigint")

    def load(self, orders: DataFrame, load_no: int) -> None:
        """Upsert orders from both layouts, given in the common schema. Rerunning a published load is a no-op."""
        if load_no in self.loads.batch_ids():
            return
        if load_no != self._next_load():
            raise ValueError(
                f"The next load is number {self._next_load()}, not {load_no}."
            )
        with scratch_scope():
            deliveries = with_arrival(orders)
            _, versions = self._versions.before_and_after(
                deliveries.dropna(subset="order_id"), load_no
            )
            self._extend_dimensions(deliveries, load_no)

            latest = max_by(
                struct("layout", *COMMON_FIELDS), struct("layout", "arrival")
            ).alias("latest")
            facts = materialize(
                _normalize_columns(
                    versions.groupBy("order_id").agg(latest).select("latest.*")
                )
            )
            # The client join is the likeliest to shuffle, so run it last, after surrogate keys replace other strings.
            for dimension in reversed(self._dimensions.values()):
                key, natural_key = dimension.changes.schema.names[:2]
                facts = lookup_join(
                    facts,
                    dimension.read(load_no + 1).select(key, natural_key),
                    [natural_key],
                    "left",
                    repeating=True,
                )
            self._facts.write(facts, load_no)
            self._publish(load_no)

    def facts(self) -> DataFrame:
        """Return the current fact for each order, preferring layout 2 if the order is in both layouts."""
        return self._facts.read(self._next_load())

    def dimension(self, name: str) -> DataFrame:
        """Return the "client", "product" or "date" dimension table."""
        return self._dimensions[name].read(self._next_load())

    def sales(self) -> DataFrame:
        """Return the facts joined to their dimensions."""
        sales = self.facts()
        for name in self._dimensions:
            sales = lookup_join(
                sales,
                self.dimension(name).drop("named_at"),
                [f"{name}_key"],
                repeating=True,
            )
        return sales

    def _next_load(self) -> int:
        return max(self.loads.batch_ids(), default=0) + 1

    def _extend_dimensions(self, df: DataFrame, load_no: int) -> None:
        """Upsert all dimensions from one scan for distinct raw values. Only rows with a client name are reread."""
        has_name = col("client_name").isNotNull()
        raw_values = materialize(
            _get_distinct_raw_values(
                df.withColumn("client_id", when(~has_name, col("client_id")))
            )
        )
        unknown_member = self._spark.range(1).select(
            lit(None).cast("string").alias("client_name")
        )
        normalized = _normalize_columns(
            union_all([raw_values, unknown_member], fill_missing=True)
        )

        clients = union_all(
            [_normalize_columns(df.filter(has_name)), normalized], fill_missing=True
        )
        has_id_and_name = col("client_id").isNotNull() & has_name
        updates = clients.select(
            "client_id",
            "client_name",
            when(has_id_and_name, col("arrival")).alias("named_at"),
        )
        latest_name = max_by("client_name", "named_at").alias("client_name")
        self._add_members(
            "client", updates, load_no, latest_name, F.max("named_at").alias("named_at")
        )
        self._add_members("product", normalized.select("product_name"), load_no)

        date_cols = {
            fn.__name__: fn("order_day") for fn in (year, quarter, month, weekday)
        }
        date_key = (
            date_cols["year"] * 10_000 + date_cols["month"] * 100 + day("order_day")
        )
        date_cols["date_key"] = coalesce(date_key, lit(UNKNOWN_MEMBER_KEY)).cast("long")
        self._dimensions["date"].write(
            normalized.select("order_day").distinct().withColumns(date_cols), load_no
        )

    def _add_members(
        self, name: str, updates: DataFrame, load_no: int, *attributes: Column
    ) -> None:
        """Upsert a load's dimension members. Existing members keep their surrogate key; new ones get the next keys."""
        dimension = self._dimensions[name]
        (key, natural_key), existing = dimension.changes.schema.names[
            :2
        ], dimension.read(before=load_no)
        max_key = existing.agg(F.max(key)).first()[0] or UNKNOWN_MEMBER_KEY
        members = materialize(
            union_all([existing, updates], fill_missing=True)
            .groupBy(natural_key)
            .agg(
                F.max(key).alias(key),
                bool_or(col(key).isNull()).alias("is_mentioned"),
                *attributes,
            )
            .filter("is_mentioned")
            .withColumn(
                "is_new",
                (col(key).isNull() & col(natural_key).isNotNull()).cast("long"),
            )
        )
        numbered = running(
            members, [], [natural_key], new_before=sum_preceding("is_new")
        )
        new_key = when(col(natural_key).isNull(), UNKNOWN_MEMBER_KEY).otherwise(
            max_key + col("new_before") + 1
        )
        dimension.write(numbered.withColumn(key, coalesce(key, new_key)), load_no)

    def _publish(self, load_no: int) -> None:
        """Validate and commit a load. Members are never deleted, so only this load's facts can have orphaned keys."""
        facts = self._facts.changes.batch(load_no)
        if name := self._unsound_dimension(facts, load_no):
            raise RuntimeError(
                f"Load {load_no} is not published: it has a {name} key without exactly one member."
            )
        order_count, fact_count = (
            facts.groupBy("order_id").count().agg(count("*"), F.sum("count")).first()
        )
        if order_count != (fact_count or 0):
            raise RuntimeError(
                f"Load {load_no} is not published: it has an order with several facts."
            )
        self.loads.write(
            self._spark.sql("SELECT CAST(? AS bigint) AS facts_written", [order_count]),
            load_no,
        )

    def _unsound_dimension(self, facts: DataFrame, load_no: int) -> str | None:
        """Return the first dimension with a missing or duplicate key, if any, using one pass over the facts."""
        names = list(self._dimensions)
        keys = facts.select(
            posexplode(array(*[f"{name}_key" for name in names])), lit(0)
        )
        for index, (name, dimension) in enumerate(self._dimensions.items()):
            keys = keys.union(
                dimension.read(load_no + 1).select(lit(index), f"{name}_key", lit(1))
            )
        by_key = keys.toDF("dimension", "key", "members").groupBy("dimension", "key")
        invalid_keys = by_key.agg(F.sum("members").alias("members")).filter(
            col("members") != 1
        )
        first_index = invalid_keys.agg(F.min("dimension")).first()[0]
        return None if first_index is None else names[first_index]


def _get_distinct_raw_values(df: DataFrame) -> DataFrame:
    """Return the distinct raw client ids, product names and order dates, one value per row."""
    fields = ("client_id", "product_name", "order_date")
    return df.groupingSets([[field] for field in fields], *fields).count().drop("count")


def _newest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest fact per order. Most orders appear in just one load, so only their ids are shuffled."""
    duplicate_ids = facts.groupBy("order_id").count().filter(col("count") > 1)
    possible_duplicates, unique_facts = split_by_bloom_filter(
        facts, duplicate_ids, ["order_id"]
    )
    return unique_facts.unionByName(upsert_by("order_id")(possible_duplicates))


def _normalize_columns(df: DataFrame) -> DataFrame:
    normalizers = {
        "client_id": code_key,
        "client_name": trimmed,
        "product_name": name_key,
    }
    return df.withColumns(
        {name: fn(name) for name, fn in normalizers.items()}
        | {"order_day": order_day()}
    )


def build_sales_mart(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    split_at: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the mart in two loads, split by landing time at `split_at`, and return the denormalized sales."""
    mart = SalesMart(spark, resolve_output_folder(spark, out, "mart"))
    orders = read_unified_orders(spark, data_dir)
    mart.load(orders.filter(col("landed_at") < split_at), 1)
    mart.load(orders.filter(col("landed_at") >= split_at), 2)
    dimension_cols = (
        "client_key",
        "client_id",
        "client_name",
        "product_key",
        "product_name",
        "order_day",
    )
    return mart.sales().select(
        "order_id", "layout", *dimension_cols, "quantity", "total_amount", "status"
    )
