"""Input table readers and derived views shared across queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.contract import Contract
from snapledger.functions.times import start_of_day
from snapledger.operators.calendar import Calendar
from snapledger.operators.feeds import FeedCatalog
from snapledger.operators.snapshots import Snapshots, get_latest_snapshot
from snapledger.operators.validation import check_lines, valid_rows
from snapledger.sources.declared import read_parquet_with_schema

PRODUCT_LINE = Contract.of(
    {"id": "int", "prod": "string", "descr": "string", "price": "double"}, keys=["id"]
)
PRODUCT_ROW = Contract.of(
    {"id": "long", "prod": "string", "descr": "string", "price": "double"}, keys=["id"]
)

SCHEMAS = {
    "product_lines": "line_id bigint, extract_date date, sender string, file_name string, "
    "arrived_at timestamp_ntz, line string",
    "run_folders": "folder string, finished boolean",
    "run_lines": "line_id bigint, folder string, line string",
    "feed_columns": "column_no bigint, feed string, col_name string, col_type string, "
    "is_key boolean",
    "feed_lines": "line_id bigint, feed string, extract_date date, line string",
    "product_rows": "row_id bigint, extract_date date, id bigint, prod string, descr string, "
    "price double",
    "product_history": "version_id bigint, id bigint, prod string, descr string, price double, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, op string",
    "product_changes": "change_id bigint, id bigint, op string, prod string, descr string, "
    "price double, effective_at timestamp_ntz, arrived_at timestamp_ntz",
    "product_orders": "order_id bigint, id bigint, quantity int, ordered_at timestamp_ntz, "
    "arrived_at timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint, "
    "l_quantity double, l_extendedprice double",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Parquet extracts, failing if any file is missing a column."""
    table_name = "product_rows"
    return read_parquet_with_schema(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def read_checked_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all delivered product lines, adding `fields` and `reasons`."""
    return check_lines(read_table(spark, data_dir, "product_lines"), PRODUCT_LINE)


def read_valid_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid product lines with typed columns, including duplicates."""
    return valid_rows(read_table(spark, data_dir, "product_lines"), PRODUCT_LINE)


def read_product_calendar(spark: SparkSession, data_dir: str) -> Calendar:
    """Return the product extract dates, including those with no valid lines."""
    return Calendar.of(read_table(spark, data_dir, "product_lines"))


def get_latest_run_time(calendar: Calendar) -> datetime:
    """Return the start of the latest extract date, or of today if there are no extracts."""
    return start_of_day(max(calendar.dates, default=date.today()))


def read_product_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Build a snapshot of each product extract, keeping the first valid line per id."""
    valid = read_valid_product_lines(spark, data_dir)
    calendar = read_product_calendar(spark, data_dir)
    return Snapshots.of(valid, PRODUCT_LINE, calendar)


def read_past_and_latest_snapshots(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> tuple[Snapshots, DataFrame]:
    """Return the product snapshots split into (all earlier snapshots, latest snapshot)."""
    valid = read_valid_product_lines(spark, data_dir)
    calendar = calendar or read_product_calendar(spark, data_dir)
    past = Snapshots.of(valid, PRODUCT_LINE, calendar).only(slice(-1))
    return past, get_latest_snapshot(valid, PRODUCT_LINE, calendar)


def read_feeds_with_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeedCatalog]:
    """Read all feed lines and the catalog of declared feed contracts."""
    catalog = FeedCatalog.from_table(read_table(spark, data_dir, "feed_columns"))
    return read_table(spark, data_dir, "feed_lines"), catalog


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format timestamps as yyyy-MM-dd HH:mm:ss, as year 9999 overflows pandas and other clients."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    return df.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
    )
