"""Declared schemas of the operational and warehouse tables.

The first column of every table is its key.  Text widths are the declared
column widths in characters; ``column_limit_check`` reports values over them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """A schema of nullable columns."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ITEM_TYPE = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.DecimalType(10, 3)),
    ]
)

STORE = _schema(
    [
        ("store_id", T.LongType()),
        ("store_name", T.StringType()),
        ("city", T.StringType()),
        ("address", T.StringType()),
        ("last_updated", T.TimestampNTZType()),
    ]
)
EMPLOYEE = _schema(
    [
        ("employee_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("store_id", T.LongType()),
        ("hire_date", T.DateType()),
        ("last_updated", T.TimestampNTZType()),
    ]
)
PAYMENT = _schema(
    [
        ("payment_id", T.LongType()),
        ("payment_method", T.StringType()),
        ("last_updated", T.TimestampNTZType()),
    ]
)
PROMOTION = _schema(
    [
        ("promotion_id", T.LongType()),
        ("promotion_name", T.StringType()),
        ("discount_percentage", T.DecimalType(4, 2)),
        ("start_date", T.TimestampNTZType()),
        ("end_date", T.TimestampNTZType()),
        ("last_updated", T.TimestampNTZType()),
    ]
)
PRODUCT = _schema(
    [
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("product_category", T.StringType()),
        ("price", T.DecimalType(10, 2)),
        ("promotion_id", T.LongType()),
        ("last_updated", T.TimestampNTZType()),
    ]
)
PROMOTION_REQUEST = _schema(
    [
        ("request_id", T.LongType()),
        ("promotion_name", T.StringType()),
        ("discount_percent", T.IntegerType()),
        ("start_text", T.StringType()),
        ("end_text", T.StringType()),
        ("requested_at", T.TimestampNTZType()),
    ]
)
RECEIPT = _schema(
    [
        ("receipt_id", T.LongType()),
        ("store_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("date_time", T.TimestampNTZType()),
        ("payment_id", T.LongType()),
        ("total_price", T.DecimalType(24, 9)),
        ("last_updated", T.TimestampNTZType()),
    ]
)
RECEIPT_ITEM = _schema(
    [
        ("receipt_item_id", T.LongType()),
        ("receipt_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.LongType()),
        ("total_price", T.DecimalType(10, 2)),
        ("promotion_id", T.LongType()),
        ("new_total_price", T.DecimalType(24, 9)),
        ("last_updated", T.TimestampNTZType()),
    ]
)
BASKET = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("payment_id", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
    ]
)
RECEIPT_EDIT = _schema(
    [
        ("edit_id", T.LongType()),
        ("receipt_id", T.LongType()),
        ("action", T.StringType()),
        ("store_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("payment_id", T.LongType()),
        ("edited_at", T.TimestampNTZType()),
    ]
)

DIM_DATE = _schema(
    [
        ("date_id", T.LongType()),
        ("date", T.TimestampNTZType()),
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        ("day", T.IntegerType()),
        ("week", T.IntegerType()),
        ("quarter", T.StringType()),
        ("semester", T.StringType()),
        ("month_name", T.StringType()),
        ("day_in_week", T.StringType()),
        ("number_day_in_month", T.IntegerType()),
        ("work_day_indicator", T.StringType()),
    ]
)
DIM_STORE = _schema(
    [
        ("dim_store_id", T.LongType()),
        ("store_id", T.LongType()),
        ("name", T.StringType()),
        ("location", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
    ]
)
DIM_CASHIER = _schema(
    [
        ("dim_cashier_id", T.LongType()),
        ("cashier_id", T.LongType()),
        ("name", T.StringType()),
        ("hire_date", T.DateType()),
    ]
)
DIM_PRODUCT = _schema(
    [
        ("dim_product_id", T.LongType()),
        ("product_id", T.LongType()),
        ("name", T.StringType()),
        ("category", T.StringType()),
        ("price", T.DecimalType(24, 9)),
    ]
)
DIM_PROMOTION = _schema(
    [
        ("dim_promotion_id", T.LongType()),
        ("promotion_id", T.LongType()),
        ("promotion_name", T.StringType()),
        ("discount_percentage", T.StringType()),
        ("start_date", T.TimestampNTZType()),
        ("end_date", T.TimestampNTZType()),
    ]
)
DIM_PAYMENT = _schema(
    [
        ("dim_payment_id", T.LongType()),
        ("payment_id", T.LongType()),
        ("full_payment_method", T.StringType()),
        ("payment_method", T.StringType()),
        ("method_name", T.StringType()),
    ]
)
FACT_RECEIPT_ITEM = _schema(
    [
        ("fact_receipt_item_id", T.LongType()),
        ("date_id", T.LongType()),
        ("dim_store_id", T.LongType()),
        ("dim_cashier_id", T.LongType()),
        ("dim_product_id", T.LongType()),
        ("dim_promotion_id", T.LongType()),
        ("dim_payment_id", T.LongType()),
        ("quantity_sold", T.LongType()),
        ("unit_price", T.DecimalType(24, 9)),
        ("total_price", T.DecimalType(24, 9)),
        ("discount_amount", T.DecimalType(24, 9)),
        ("final_price", T.DecimalType(24, 9)),
        ("receipt_number", T.StringType()),
    ]
)
FACT_RECEIPT = _schema(
    [
        ("fact_receipt_id", T.LongType()),
        ("date_id", T.LongType()),
        ("dim_store_id", T.LongType()),
        ("dim_cashier_id", T.LongType()),
        ("dim_promotion_id", T.LongType()),
        ("dim_payment_id", T.LongType()),
        ("receipt_number", T.StringType()),
        ("total_amount", T.DecimalType(24, 9)),
        ("total_discount", T.DecimalType(24, 9)),
        ("final_amount", T.DecimalType(24, 9)),
    ]
)

# Operational tables in parent-before-child load order.
OPERATIONAL_TABLES = {
    "store": STORE,
    "employee": EMPLOYEE,
    "payment": PAYMENT,
    "promotion": PROMOTION,
    "product": PRODUCT,
    "receipt": RECEIPT,
    "receipt_item": RECEIPT_ITEM,
}

# Tables arriving from tills and back-office tools.
INPUT_TABLES = {
    "promotion_request": PROMOTION_REQUEST,
    "basket": BASKET,
    "receipt_edit": RECEIPT_EDIT,
}

SALES_TABLES = {**OPERATIONAL_TABLES, **INPUT_TABLES}

WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_store": DIM_STORE,
    "dim_cashier": DIM_CASHIER,
    "dim_product": DIM_PRODUCT,
    "dim_promotion": DIM_PROMOTION,
    "dim_payment": DIM_PAYMENT,
    "fact_receipt_item": FACT_RECEIPT_ITEM,
    "fact_receipt": FACT_RECEIPT,
}

# Declared text widths of the operational tables, in characters.
TEXT_WIDTHS = {
    "store": {"store_name": 100, "city": 100, "address": 255},
    "employee": {"first_name": 100, "last_name": 100},
    "promotion": {"promotion_name": 35},
    "product": {"product_name": 100, "product_category": 100},
    "payment": {"payment_method": 25},
}

# Characters that the warehouse's text columns hold, often fewer than their sources.
WAREHOUSE_TEXT_WIDTHS = {
    "dim_store": {"name": 30, "location": 30, "city": 20, "country": 15},
    "dim_cashier": {"name": 35},
    "dim_product": {"name": 25, "category": 15},
    "dim_promotion": {"promotion_name": 35, "discount_percentage": 5},
    "dim_payment": {"full_payment_method": 20, "payment_method": 10, "method_name": 15},
}

# Master tables are the same size at every scale; these bounds gate broadcasts.
MASTER_TABLES = ("store", "employee", "payment", "promotion", "product")


def key_column(schema: T.StructType) -> str:
    """The key of a table is its first column."""
    return schema.fields[0].name
