"""The six raw feeds: fixed schemas and readers.

Feeds bind by column position.  The schemas below are the bronze layout of
each feed in file order; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Bronze schema of each feed, columns in file order.
FEED_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_loc_a101": "cid string, cntry string",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

FEEDS = tuple(FEED_SCHEMAS)

# Text of the daily sales drops: one row per line of a delivered file.
DROP_LINES_SCHEMA = "file_name string, file_time timestamp_ntz, line_no int, line string"

# Date and timestamp text formats of the CSV feeds.
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def feed_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(FEED_SCHEMAS[name])


def read_table(spark: SparkSession, directory: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one Parquet table ``<directory>/<name>.parquet`` under ``schema``.

    A given schema is handed to the reader, so no footer is read to infer it
    and only the selected columns are ever scanned.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one raw feed stored as Parquet, under its fixed bronze schema."""
    return read_table(spark, directory, name, FEED_SCHEMAS[name])


def read_feeds(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """All six raw feeds stored as Parquet tables in one folder."""
    return {name: read_feed(spark, directory, name) for name in FEEDS}


def read_drop_lines(spark: SparkSession, directory: str) -> DataFrame:
    """The text lines of the daily sales drop files."""
    return read_table(spark, directory, "sales_feed_lines", DROP_LINES_SCHEMA)


def read_returns(spark: SparkSession, directory: str) -> DataFrame:
    """Returned order lines: order number, product number, date, units and refund."""
    schema = "rtn_ord_num string, rtn_prd_key string, rtn_dt int, rtn_quantity int, rtn_refund int"
    return read_table(spark, directory, "crm_sales_returns", schema)


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a comma-separated feed file by column position under its fixed schema.

    The header line is skipped, empty fields become NULL, padding is kept and
    quote characters are ordinary data.  Any row that breaks the schema fails
    the read with the offending record in the error (``FAILFAST``).  CRLF and
    LF line ends are both accepted.
    """
    return (
        spark.read.schema(feed_schema(name))
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("sep", ",")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("multiLine", "false")
        .csv(path)
    )
