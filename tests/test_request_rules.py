"""Rules of single requests that are easy to get nearly right, on requests made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.functions import body as B
from reelhouse.operators.orders import orders_as_json
from reelhouse.operators.requests import attribute
from reelhouse.operators.visits import shopping_visits
from tests.helpers import T0, frame, member, request


def test_only_a_body_that_ends_with_its_object_is_an_object(spark):
    bodies = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "", None]
    got = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string").select("k", B.is_object(B.parse(F.col("body"))).alias("ok"))
    assert [r.ok for r in got.orderBy("k").collect()] == [True, True] + [False] * 8


def test_visits_keep_requests_without_an_action_and_count_repeats_once(spark):
    members = frame(spark, "members", [member("u", "t"), member("v", "s")])
    rows = [request(1, "search", "t"), request(2, "cart_remove", "t", minutes=29), request(3, None, "t", minutes=70), request(4, "search", "T"), request(5, "checkout", None)]
    visits = shopping_visits(frame(spark, "request_log", rows + rows[:3]), members).orderBy("started_at").collect()
    assert [tuple(v) for v in visits] == [("u", rows[0][1], rows[1][1], 2, 1, 0, 0, "cart"), ("u", rows[2][1], rows[2][1], 1, None, None, None, "other")]


def test_order_times_do_not_follow_the_session_zone(spark):
    orders = frame(spark, "purchases", [(1, "u", Decimal(1), T0.replace(month=3, day=31, year=2024, hour=2, minute=30), True)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert '"order_ts":"2024-03-31 02:30:00"' in orders_as_json(orders, frame(spark, "purchase_lines", []), frame(spark, "films", [])).first().json
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_request_keeps_one_row_with_its_sender(spark):
    members = frame(spark, "members", [member("u", "t"), member("v", "s")])
    log = frame(spark, "request_log", [request(k, "rate", "t" if k % 10 else None) for k in range(200)])
    joined = attribute(log, members)
    assert joined.count() == 200 and joined.where("user_id = 'u'").count() == 180
