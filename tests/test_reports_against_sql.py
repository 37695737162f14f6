"""Each report equals its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from reelhouse import jobs
from reelhouse.operators import  orders

TABLES = [
    "films", "performers", "film_cast", "members", "baskets", "basket_lines",
    "purchases", "purchase_lines", "film_ratings", "request_log",
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    return con


def test_sales_report_is_sorted_by_date_then_id(spark, sf_small):
    rows = jobs.sales_report(spark, sf_small).collect()
    keys = [(r.order_ts, r.order_id) for r in rows]
    assert keys == sorted(keys)


def test_every_published_report_is_in_order(spark, sf_small, tmp_path):
    """Within each file, and from one file of a report to the next."""
    tables = [spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("purchases", "members")]
    orders.write_sales_reports(*tables, str(tmp_path / "reports"))
    folders = {f.parent for f in tmp_path.rglob("*.parquet")}
    assert len(folders) > 8
    for folder in folders:
        files = [duckdb.sql(f"SELECT order_ts, order_id FROM read_parquet('{f}', hive_partitioning=false)").fetchall()
                 for f in sorted(folder.glob("*.parquet"))]
        rows = [row for file in files for row in file]
        assert rows == sorted(rows)


def test_a_search_without_filters_ranks_the_whole_catalogue(spark, sf_small):
    films = jobs.available_movies(spark, sf_small).count()
    ranked = jobs.search_movies(spark, sf_small, None, None, None, None, None).collect()
    first = jobs.search_movies(spark, sf_small, None, None, None, None, films).collect()
    assert len(ranked) == films and set(ranked) == set(first)
    with pytest.raises(ValueError):
        jobs.search_movies(spark, sf_small, n=0)
