"""Daily sales CSV drops: parse, quarantine, audit and merge.

A drop file arrives as rows of text lines (file name, arrival time, line
number, line).  Everything here is built-in column logic: lines are split
with ``split`` and checked with regular expressions and ``try_cast``, so the
parse runs in whole-stage codegen on every partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstrata.operators.cleanse import parse_int_date
from salesstrata.operators.gold import broadcast_if_small
from salesstrata.operators.silver import SALES_COLUMNS, cleansed_sales_columns

# Field types of a drop line, in the sales feed's column order.
DROP_FIELD_TYPES = (
    ("sls_ord_num", "string"),
    ("sls_prd_key", "string"),
    ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"),
    ("sls_ship_dt", "int"),
    ("sls_due_dt", "int"),
    ("sls_sales", "int"),
    ("sls_quantity", "int"),
    ("sls_price", "int"),
)
FIELD_COUNT = len(DROP_FIELD_TYPES)
# Shape of a valid line: two text fields, then seven fields that are empty or
# integers.  Anchored with ``\z``: ``$`` would also match before a trailing
# carriage return.
VALID_SHAPE = r"^[^,]*,[^,]*(,(-?[0-9]+)?){7}\z"
# Integers of up to nine digits fit every column; longer ones need a range check.
LONG_NUMBER = r"[0-9]{10}"
REASON_FIELD_COUNT = "field_count"
REASON_NOT_INTEGER = "not_integer"


def _text() -> Column:
    """The line without one trailing carriage return."""
    line = F.col("line")
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, file_time) of the earliest delivery of each file name."""
    return lines.groupBy("file_name").agg(F.min("file_time").alias("file_time"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than headers and blank lines, of every delivery."""
    return lines.filter((F.col("line_no") != 1) & (_text() != ""))


def first_delivery_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each file's first delivery, each once; later deliveries are ignored.

    The deliveries table has one row per file, far fewer than lines; after
    a size check it is broadcast, so other deliveries are filtered out where
    they are read.  Rows that repeat a line number of a delivery are copies.
    """
    firsts = broadcast_if_small(first_deliveries(lines))
    return (
        data_lines(lines)
        .join(firsts, ["file_name", "file_time"], "left_semi")
        .distinct()
    )


def _typed_fields(text: Column) -> list[Column]:
    """The nine fields, empty as NULL, integers cast.

    Only meaningful on valid lines, whose integer fields the shape check has
    already confirmed as plain digits.
    """
    fields = F.split(text, ",", -1)
    typed = []
    for i, (name, kind) in enumerate(DROP_FIELD_TYPES):
        raw = F.get(fields, i)
        value = F.when(raw != "", raw)
        if kind != "string":
            value = value.try_cast(kind)
        typed.append(value.alias(name))
    return typed


def _fits_types(text: Column) -> Column:
    """Every integer field of a well-shaped line fits its column type."""
    fields = F.split(text, ",", -1)
    ok = F.lit(True)
    for i, (_, kind) in enumerate(DROP_FIELD_TYPES):
        if kind != "string":
            raw = F.get(fields, i)
            ok = ok & ((raw == "") | raw.try_cast(kind).isNotNull())
    return ok


def valid_line(text: Column) -> Column:
    """Exactly nine fields, fields 3-9 empty or integers that fit their types.

    One anchored regular expression checks the shape; the per-field range
    casts run only for the rare lines holding a number of ten or more digits.
    """
    return text.rlike(VALID_SHAPE) & (~text.rlike(LONG_NUMBER) | _fits_types(text))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields split, typed and validated.

    Adds ``__n`` (field count), ``__valid`` and the nine typed fields.
    """
    text = _text()
    return lines.select(
        "*",
        F.size(F.split(text, ",", -1)).alias("__n"),
        *_typed_fields(text),
        valid_line(text).alias("__valid"),
    )


def ingest_sales_drops(lines: DataFrame) -> DataFrame:
    """Typed sales lines of first deliveries, in the sales feed's schema plus origin."""
    parsed = parsed_lines(first_delivery_lines(lines))
    return parsed.filter("__valid").select(*SALES_COLUMNS, "file_name", "line_no")


def quarantine_sales_lines(lines: DataFrame) -> DataFrame:
    """Data lines of first deliveries that do not parse, with the reason."""
    parsed = parsed_lines(first_delivery_lines(lines))
    reason = F.when(F.col("__n") != FIELD_COUNT, REASON_FIELD_COUNT).otherwise(REASON_NOT_INTEGER)
    return parsed.filter(~F.col("__valid")).select("file_name", "line_no", "line", reason.alias("reason"))


def drop_file_audit(lines: DataFrame) -> DataFrame:
    """Per file name: deliveries, first arrival, and data/valid/quarantined lines of the first."""
    deliveries = lines.groupBy("file_name").agg(
        F.count_distinct("file_time").alias("deliveries"),
        F.min("file_time").alias("first_arrival"),
    )
    parsed = parsed_lines(first_delivery_lines(lines))
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("__valid")).alias("valid_lines"),
        F.count_if(~F.col("__valid")).alias("quarantined_lines"),
    )
    return deliveries.join(counts, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_arrival",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce("quarantined_lines", F.lit(0)).cast("bigint").alias("quarantined_lines"),
    )


def file_date(file_name: Column) -> Column:
    """The ``yyyyMMdd`` date after ``sales_details_`` in a drop file's name."""
    digits = F.regexp_extract(file_name, r"sales_details_([0-9]{8})", 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")


def late_drop_lines(ingested: DataFrame, max_days: int = 7) -> DataFrame:
    """Drop lines whose order date is more than ``max_days`` before their file's date."""
    order_date = parse_int_date("sls_order_dt")
    days = F.datediff(file_date(F.col("file_name")), order_date)
    return ingested.select(
        "file_name", "line_no", "sls_ord_num", order_date.alias("order_date"), days.alias("days_late")
    ).filter(F.col("days_late") > max_days)


def cleansed_drop_lines(ingested: DataFrame) -> DataFrame:
    """Ingested drop lines under the silver sales rules, keeping their origin."""
    return ingested.select(*cleansed_sales_columns(), "file_name", "line_no")


ORIGIN_COLUMNS = ("file_name", "line_no")


def with_origin(sales: DataFrame) -> DataFrame:
    """Silver sales rows with empty origin columns (lines of the main feed)."""
    return sales.select(
        *SALES_COLUMNS,
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )


def upsert_sales_corrections(target: DataFrame, source: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge cleansed drop lines into silver sales on (order number, product key).

    ``target`` holds silver sales columns plus origin columns ``file_name``
    and ``line_no`` (NULL for lines of the main feed; see ``with_origin``);
    ``source`` holds cleansed drop lines with their origin, and
    ``deliveries`` the arrival time of each file (file_name, file_time).
    For every key in the source, the rows of its latest file (by arrival
    time, then name) replace all target rows of that key; target keys absent
    from the source stay; source rows with a NULL key part are appended
    unless their origin is already in the target.  The result keeps the
    origin columns, so applying the same source again changes nothing.
    """
    cols = [*SALES_COLUMNS, *ORIGIN_COLUMNS]
    keys = ["sls_ord_num", "sls_prd_key"]
    keyed = F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()
    src = source.join(
        broadcast_if_small(deliveries.select("file_name", "file_time")), "file_name", "left"
    )
    src_keyed = src.filter(keyed)
    latest = src_keyed.groupBy(*keys).agg(
        F.max(F.struct("file_time", "file_name")).alias("__latest")
    )
    winners = (
        src_keyed.join(latest, keys)
        .filter(
            F.col("file_time").eqNullSafe(F.col("__latest.file_time"))
            & F.col("file_name").eqNullSafe(F.col("__latest.file_name"))
        )
        .select(*cols)
    )
    kept = target.select(*cols).join(latest.select(*keys), keys, "left_anti")
    seen = target.filter(F.col("file_name").isNotNull()).select(
        F.col("file_name").alias("__f"), F.col("line_no").alias("__l")
    )
    appended = (
        src.filter(~keyed)
        .join(seen, (F.col("file_name") == F.col("__f")) & (F.col("line_no") == F.col("__l")), "left_anti")
        .select(*cols)
    )
    return kept.unionByName(winners).unionByName(appended)


def store_of(file_name: Column) -> Column:
    """The store code after the date in a drop file's name."""
    return F.regexp_extract(file_name, r"sales_details_[0-9]{8}_([^.]*)\.csv", 1)


def store_daily_sales(ingested: DataFrame) -> DataFrame:
    """Per (file date, store): lines, orders, sales and units of the cleansed drop lines.

    A store whose drop for a day is missing has no row for that day, so
    gaps show up against the calendar.
    """
    lines = cleansed_drop_lines(ingested)
    return lines.groupBy(
        file_date(F.col("file_name")).alias("file_date"), store_of(F.col("file_name")).alias("store")
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("sls_sales").cast("bigint").alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
    )


def late_line_share(ingested: DataFrame, max_days: int = 7) -> DataFrame:
    """Per file date: dated lines, lines more than ``max_days`` late, and their share."""
    order_date = parse_int_date("sls_order_dt")
    fdate = file_date(F.col("file_name"))
    late = F.datediff(fdate, order_date) > max_days
    per_day = (
        ingested.filter(order_date.isNotNull())
        .groupBy(fdate.alias("file_date"))
        .agg(F.count(F.lit(1)).alias("dated_lines"), F.count_if(late).alias("late_lines"))
    )
    return per_day.select(
        "file_date", "dated_lines", "late_lines",
        (F.col("late_lines") / F.col("dated_lines")).alias("late_share"),
    )
