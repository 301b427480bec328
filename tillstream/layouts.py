"""Schemas and column mappings for the two order file layouts."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Numeric order fields across both layouts. All other fields, including the order date, are strings.
_NUMERIC_TYPES = {
    "order_id": LongType(),
    "quantity": IntegerType(),
    "price": DoubleType(),
    "total": DoubleType(),
    "unit_price": DoubleType(),
    "total_amount": DoubleType(),
}

# Union of the fields in both layouts, using layout 2's names where they differ.
COMMON_FIELDS = (
    "order_id",
    "client_id",
    "client_name",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "total_amount",
    "order_date",
    "status",
)

# Sort key for arrival order. The last two columns uniquely identify a row within its feed.
ARRIVAL_COLUMNS = ("landed_at", "file_name", "line_no")


def get_field_type(name: str) -> DataType:
    """Return the Spark data type of an order field."""
    return _NUMERIC_TYPES.get(name, StringType())


# Schemas for tables that hold orders of both layouts: source metadata columns and order fields.
SOURCE_SCHEMA = "layout int, file_name string, line_no bigint, landed_at timestamp"
COMMON_SCHEMA = ", ".join(
    f"{name} {get_field_type(name).simpleString()}" for name in COMMON_FIELDS
)


@dataclass(frozen=True)
class Layout:
    """An order file layout: its nine fields in file order, and the column mappings used by the reports."""

    number: int
    fields: tuple[str, ...]
    product_name: str
    price: str
    amount: str
    product_keys: tuple[str, ...]
    client_keys: tuple[str, ...]
    client_label: str
    reports_mean_price: bool

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, get_field_type(name)) for name in self.fields]
        )

    def own_name(self, common_name: str) -> str | None:
        """Return this layout's column name for one of `COMMON_FIELDS`, or None if it lacks the field."""
        aliases = {
            "product_name": self.product_name,
            "unit_price": self.price,
            "total_amount": self.amount,
        }
        name = aliases.get(common_name, common_name)
        return name if name in self.fields else None


V1 = Layout(
    number=1,
    fields=(
        "order_id",
        "client_id",
        "client_name",
        "product",
        "quantity",
        "price",
        "order_date",
        "status",
        "total",
    ),
    product_name="product",
    price="price",
    amount="total",
    product_keys=("product",),
    client_keys=("client_id", "client_name"),
    client_label="client_name",
    reports_mean_price=False,
)

V2 = Layout(
    number=2,
    fields=(
        "order_id",
        "client_id",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
        "total_amount",
        "order_date",
        "status",
    ),
    product_name="product_name",
    price="unit_price",
    amount="total_amount",
    product_keys=("product_id", "product_name"),
    client_keys=("client_id",),
    client_label="client_id",
    reports_mean_price=True,
)

LAYOUTS = (V1, V2)


def layout_for(number: int = 1) -> Layout:
    """Return `V1` if `number` is 1, and `V2` for any other integer."""
    return V1 if number == 1 else V2
