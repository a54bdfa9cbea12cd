"""Hand-computed cases for the cleansing rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from salesstrata.functions.expressions import decode_code, percent_text
from salesstrata.operators import cleanse as C
from salesstrata.operators import silver as S

D = dt.date


def test_sales_and_price_repair_truth_table(spark):
    # (raw sales, quantity, raw price) -> (sales, price)
    cases = [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((20, 2, None), (20, 10)),
        ((25, 2, None), (25, 12)),
        ((20, 2, -10), (20, 10)),
        ((30, 2, -10), (20, 15)),
        ((20, 2, 0), (0, 10)),
        ((None, 2, None), (None, None)),
        ((-7, 2, None), (None, -3)),
        ((20, 0, None), (20, None)),
        ((20, 0, 10), (0, 10)),
        # A product, and a quotient, that no int holds.
        ((0, 100_000, 100_000), (None, 100_000)),
        ((-(2**31), -1, None), (None, None)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "sls_sales int, sls_quantity int, sls_price int")
    got = df.select(
        C.repaired_sales("sls_sales", "sls_quantity", "sls_price"),
        C.repaired_price("sls_sales", "sls_quantity", "sls_price"),
    ).collect()
    assert [tuple(r) for r in got] == [e for _, e in cases]


def test_latest_customer_version_wins(spark):
    rows = [
        (1, "AW1", "a", "x", "S", "F", D(2020, 1, 1)),
        (1, "AW1", "b", "x", "S", "F", D(2020, 2, 1)),
        (1, "AW1", "c", "x", "S", "F", None),
        (None, "AW9", "n", "x", "S", "F", D(2021, 1, 1)),
        (2, "AW2", "only", "x", "M", "M", None),
    ]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                               "cst_marital_status string, cst_gndr string, cst_create_date date")
    out = {r["cst_id"]: r["cst_firstname"] for r in S.silver_customers(df).collect()}
    assert out == {1: "b", 2: "only"}


def test_code_decoding(spark):
    df = spark.createDataFrame(
        [(" f", " female ", "DE"), ("Female", "m", "USA "), (None, " ", None), ("m ", "MALE", " France"),
         ("x", "Unknown", " ")],
        "crm string, erp string, cntry string",
    )
    got = df.select(
        decode_code("crm", C.GENDER_CODES),
        decode_code("erp", C.ERP_GENDER_CODES),
        C.normalize_country("cntry"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Female", "Female", "Germany"),
        ("N/A", "Male", "United States"),
        ("N/A", "N/A", "N/A"),
        ("Male", "Male", "France"),
        ("N/A", "N/A", "N/A"),
    ]


def test_trim_keeps_tabs_and_other_white_space(spark):
    from salesstrata.functions.expressions import strip_spaces

    df = spark.createDataFrame([(" \ta\u00a0 ",)], "s string")
    assert df.select(strip_spaces("s")).first()[0] == "\ta\u00a0"


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (5489,), (None,), (20230230,), (-2023010,)], "d int")
    got = [r[0] for r in df.select(C.parse_int_date("d")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None, None]


def test_id_prefix_and_birthdates(spark):
    df = spark.createDataFrame(
        [("NASAW1", D(2026, 1, 1)), ("AW1", D(2026, 1, 2)), ("AWNAS1", D(1916, 2, 10)), ("nasAW2", None)],
        "cid string, bdate date",
    )
    got = df.select(C.strip_id_prefix("cid"), C.null_future_dates("bdate", "2026-01-01")).collect()
    assert [tuple(r) for r in got] == [
        ("AW1", D(2026, 1, 1)), ("AW1", None), ("AWNAS1", D(1916, 2, 10)), ("AW2", None)
    ]


def test_validity_end_uses_next_start(spark):
    rows = [
        (1, "AA-01-P1", "n", 1, "M", dt.datetime(2019, 3, 1), None),
        (2, "AA-01-P1", "n", 1, "M", dt.datetime(2020, 3, 1), dt.datetime(2001, 1, 1)),
        (3, "BB-02-P1", "n", 1, "M", dt.datetime(2019, 3, 1), None),
    ]
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                               "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    out = {r["prd_id"]: (r["cat_id"], r["prd_key"], r["prd_end_dt"]) for r in S.silver_products(df).collect()}
    assert out == {
        1: ("AA_01", "P1", D(2020, 2, 29)),
        2: ("AA_01", "P1", None),
        3: ("BB_02", "P1", None),
    }


def test_percent_text(spark):
    df = spark.createDataFrame(
        [(3, 6), (2, 6), (1, 6), (None, 6), (1, 8), (0, 5), (1, 3), (2, 3), (5, 0)], "p bigint, w bigint"
    )
    got = [r[0] for r in df.select(percent_text("p", "w")).collect()]
    assert got == ["50%", "33.33%", "16.67%", "%", "12.5%", "0%", "33.33%", "66.67%", "%"]
