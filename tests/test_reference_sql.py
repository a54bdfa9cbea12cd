"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import duckdb
import pytest

from salesstrata import jobs
from salesstrata.sql import available, reference_sql
from tests.conftest import as_multiset

TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
    "sales_feed_lines",
    "crm_sales_returns",
)

# The load stamp is a run time and not part of the reference rows.
RUN_COLUMNS = ("dwh_create_date",)


def duckdb_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, tables_dir)
    df = df.drop(*[c for c in RUN_COLUMNS if c in df.columns])
    cols, expected = duckdb_rows(tables_dir, name)
    assert df.columns == cols
    assert as_multiset(df.collect()) == as_multiset(expected)
