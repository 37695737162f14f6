"""Members' visits to the store, told apart by pauses between their requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import ids
from reelhouse.operators.requests import CART_ACTIONS, attribute, distinct_requests

PAUSE_MINUTES = 30


def _joined(pieces: DataFrame, keys: list[str], start: str, end: str, counts: dict[str, Column]) -> DataFrame:
    """Join pieces of visits (from ``start`` to ``end``) that no pause separates, within each key, with the sums ``counts``."""
    in_order = Window.partitionBy(*keys).orderBy(*dict.fromkeys((start, end)))
    pause = F.col(start) > F.lag(end).over(in_order) + F.expr(f"INTERVAL {PAUSE_MINUTES} MINUTES")
    numbered = pieces.withColumn("_new", F.coalesce(pause, F.lit(True)).cast("int")).withColumn(
        "_visit", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "_visit").agg(
        F.min(start).alias("started_at"), F.max(end).alias("ended_at"), *[F.sum(n).alias(c) for c, n in counts.items()]
    ).drop("_visit")


def shopping_visits(log: DataFrame, members: DataFrame) -> DataFrame:
    """One row per visit: user_id, started_at, ended_at, numbers of requests, searches, cart_adds and checkouts, and
    the furthest ``stage`` reached: checkout, cart, search or other.

    A visit ends when its member sends nothing for more than ``PAUSE_MINUTES``. The requests' own times count, not
    the order in which they arrived. Visits are put together within each hour first, so a member who sends very
    many requests is spread over tasks and leaves two rows an hour at most to be joined across hours.
    """
    is_a = lambda *actions: F.col("action").isin(*actions).cast("bigint")
    # Requests are shuffled with their action alone; it turns into numbers where they are added up.
    requests = attribute(distinct_requests(log), members).filter(F.col("user_id").isNotNull()).select(
        "user_id", F.floor(ids.epoch_seconds(F.col("ts")) / 3600).alias("hour"), "ts", "action"
    )
    counts = {
        "requests": F.lit(1).cast("bigint"),
        "searches": is_a("search"),
        "cart_adds": is_a("cart_add"),
        "checkouts": is_a("checkout"),
        "cart_changes": is_a(*CART_ACTIONS),
    }
    by_hour = _joined(requests, ["user_id", "hour"], "ts", "ts", counts).drop("hour")
    visits = _joined(by_hour, ["user_id"], "started_at", "ended_at", {c: F.col(c) for c in counts})
    stage = (
        F.when(F.col("checkouts") > 0, "checkout").when(F.col("cart_changes") > 0, "cart").when(F.col("searches") > 0, "search").otherwise("other")
    )
    return visits.select("user_id", "started_at", "ended_at", "requests", "searches", "cart_adds", "checkouts", stage.alias("stage"))


# Expected-result SQL (DuckDB dialect).

SHOPPING_VISITS_SQL = """
WITH owners AS (
  SELECT token, min(user_id) AS user_id FROM members WHERE coalesce(active, true) AND token IS NOT NULL GROUP BY token
), sent AS (
  SELECT user_id, ts, action, seq FROM (SELECT DISTINCT seq, ts, token, action FROM request_log) JOIN owners USING (token)
), marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTES, true) AS fresh FROM sent WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), numbered AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
  count(*) FILTER (action = 'search') AS searches, count(*) FILTER (action = 'cart_add') AS cart_adds,
  count(*) FILTER (action = 'checkout') AS checkouts,
  CASE WHEN bool_or(action = 'checkout') THEN 'checkout' WHEN bool_or(action IN ('cart_add', 'cart_remove')) THEN 'cart'
       WHEN bool_or(action = 'search') THEN 'search' ELSE 'other' END AS stage
FROM numbered GROUP BY user_id, visit
"""
