"""Every status and every effect of the store's change jobs, on tables made up for the tests."""

from __future__ import annotations

import uuid
from decimal import Decimal as D

import pytest

from reelhouse import schemas
from reelhouse.operators import audits, documents, orders
from reelhouse.sources.store import load_store_tables
from tests.helpers import T0, film, frame, member, request

NS = "12345678-1234-5678-1234-567812345678"
ADMINS = [member("adm", "t-adm", is_admin=True, name="Boss"), member("z-adm", "t-adm"), member("off", "t-off", is_admin=True, active=False, name="Old")]
MEMBERS = ADMINS + [member("ann", "t-ann", name="Ann", nationality="VELORIA", discount=5), member("bob", "t-bob", name="Bob", nationality="Arcadia"),
                    member("cyd", "t-cyd", name="Cyd", nationality=None), member("dan", "t-dan", name="Dan", nationality="veloria ")]


def log(spark, *rows):
    """Requests (action, token, body or keyword arguments), numbered from 1; the last one is delivered twice."""
    made = [request(seq, action, token, **(more if isinstance(more, dict) and "movie_id" in more else {"body": more})) for seq, (action, token, more) in enumerate(rows, 1)]
    return frame(spark, "request_log", [*made, made[-1]])


def by_seq(df, column="status"):
    return {r.seq: r[column] for r in df.collect()}


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def people(spark):
    return frame(spark, "members", MEMBERS)


@pytest.fixture(scope="module")
def belongings(spark):
    """Baskets, lines, orders, lines and ratings of ann, bob and an inactive member."""
    return [frame(spark, name, made) for name, made in {
        "baskets": [(1, "ann", None), (2, "bob", None), (3, "off", None)], "basket_lines": [(1, 5, 4), (1, 6, None), (2, 5, 1), (3, 6, 2)],
        "purchases": [(10, "ann", D(1), T0, True), (11, "bob", D(1), T0, True), (12, "off", D(1), T0, None)], "purchase_lines": [(10, 5, 9), (11, 5, 9), (12, 5, 1), (12, 6, 1)],
        "film_ratings": [("ann", 5, D(2)), ("bob", 5, D(8)), ("ann", 7, D(2)), ("off", 6, D(1))]}.items()]


def test_constraint_report_counts_keys_nulls_and_long_texts(spark):
    tables = {name: frame(spark, name, []) for name in schemas.STORE_TABLES}
    tables["films"] = frame(spark, "films", [film(1), film(1), film(1), film(2, title=None), film(3, title="é" * 255), film(4, title="x" * 256)])
    tables["basket_lines"] = frame(spark, "basket_lines", [(1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 2, 1), (2, 2, 1)])
    report = {tuple(r)[:3]: r.violations for r in audits.audit_constraints(tables).collect()}
    assert len(report) == 9 + 6 + 12
    assert {k: n for k, n in report.items() if n} == {
        ("films", "duplicate_key", "movie_id"): 1, ("basket_lines", "duplicate_key", "cart_id,movie_id"): 2, ("films", "not_null", "title"): 1, ("films", "too_long", "title"): 1}


def test_orders_list_their_films_at_todays_prices(spark):
    got = orders.order_details(frame(spark, "purchases", [(1, "ann", D("3.00"), T0, True), (2, "bob", D("0.00"), T0, True)]),
                               frame(spark, "purchase_lines", [(1, 8, None), (1, 5, 2), (1, 99, 1), (2, 99, 1)]), frame(spark, "films", [film(5, title="Five"), film(8, title="Eight", price=None)]))
    assert {r.order_id: list(map(tuple, r.lines)) for r in got.collect()} == {1: [(5, "Five", D("10.00"), 2), (8, "Eight", None, None)], 2: []}


def test_loading_fills_defaults_and_writes_repeated_rows_once(spark, tmp_path):
    made = {name: [] for name in schemas.STORE_TABLES} | {"basket_lines": [(1, 2, None), (1, 2, None), (1, 2, 3)], "members": [member("u", " 007 ", balance=None, discount=None, active=None)]}
    for name, table in made.items():
        frame(spark, name, table).coalesce(1).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    report = {r.table_name: (r.rows_read, r.rows_written) for r in load_store_tables(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert report == dict.fromkeys(schemas.STORE_TABLES, (0, 0)) | {"basket_lines": (3, 2), "members": (1, 1)}
    assert rows(spark.read.parquet(str(tmp_path / "out" / "basket_lines"))) == [(1, 2, 1), (1, 2, 3)]
    (loaded,) = spark.read.parquet(str(tmp_path / "out" / "members")).collect()
    assert (loaded.token, loaded.balance, loaded.discount, loaded.active) == (" 007 ", D("0.00"), 0, True)


def test_listings_are_for_the_owner_only(spark):
    own = lambda owner: str(uuid.uuid5(uuid.UUID(NS), owner))
    asked = [(seq, T0, "list", owner, "", token, None, None, None, None) for seq, (owner, token) in enumerate([("ann", own("ann").upper()), ("ann", own("bob")), ("ann", None), ("bob", own("bob"))], 1)]
    files = frame(spark, "library_files", [("ann", "b", "private", ""), ("ann", "a", "public", ""), ("ann", "a", "public", "")])
    assert rows(documents.list_file_requests(frame(spark, "file_requests", asked), files, NS)) == [(1, "a"), (1, "b")]
