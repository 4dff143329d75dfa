"""Explicit schemas and readers for the shop's raw tables.

Every table is read with a declared schema rather than footer inference, so a
schema drift upstream fails loudly at read time instead of silently changing
types downstream.  All timestamps are UTC instants (Spark ``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKETS = T.StructType([
    T.StructField("market_id", T.IntegerType()),
    T.StructField("market_code", T.StringType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("currency", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DecimalType(12, 2)),
    T.StructField("launched_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

SHOPPERS = T.StructType([
    T.StructField("shopper_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("market_id", T.IntegerType()),
    T.StructField("segment", T.StringType()),
    T.StructField("signup_ts", T.TimestampType()),
    T.StructField("updated_ts", T.TimestampType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("shopper_id", T.LongType()),
    T.StructField("market_id", T.IntegerType()),
    T.StructField("order_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(3, 2)),
    T.StructField("ship_ts", T.TimestampType()),
    T.StructField("return_flag", T.StringType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

FX_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("eur_per_unit", T.DecimalType(12, 8)),
])

INVENTORY_SNAPSHOTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("stock_units", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "markets": MARKETS,
    "products": PRODUCTS,
    "shoppers": SHOPPERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "web_events": WEB_EVENTS,
    "fx_rates": FX_RATES,
    "inventory_snapshots": INVENTORY_SNAPSHOTS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a file or a directory of parts)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_output(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table a job wrote, with its known schema; empty if nothing was written.

    A partitioned write of zero rows, or a stream that has not committed a
    batch yet, leaves no data files, so the schema cannot come from them.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


class ShopTables:
    """Lazy access to the raw shop tables under one base path.

    Reading is declarative: nothing is scanned until an action runs, and
    Catalyst prunes each scan to the columns and row groups a query needs.
    """

    def __init__(self, spark: SparkSession, base: str):
        from tidemark.session import checkpoint_root, use_utc

        use_utc(spark)
        checkpoint_root(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
