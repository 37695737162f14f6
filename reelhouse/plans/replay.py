"""Cart changes and checkouts replayed together in request order.

A checkout pays for all of the member's carts as they stand at its turn, so additions
and removals before it count and those after it go to the fresh cart it opens. Additions
and removals act on the member's newest cart. Each member's requests form one ordered
history: members are hash-partitioned, sorted by (member, seq) inside each partition, and
one Python pass per partition folds every member's history with a small state (balance,
newest cart, its lines, and what the older carts cost).
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from reelhouse.operators.accounts import _next_cart_id
from reelhouse.operators.cart_requests import ADD, REMOVE, fold_line
from reelhouse.operators.carts import effective_discount
from reelhouse.operators.requests import CART_ACTIONS, attribute, distinct_requests, quantity

OUTCOME = StructType(
    [
        StructField("seq", LongType()),
        StructField("user_id", StringType()),
        StructField("action", StringType()),
        StructField("movie_id", LongType()),
        StructField("status", StringType()),
        StructField("held", LongType()),
        StructField("order_id", LongType()),
        StructField("total", DecimalType(20, 2)),
        StructField("balance_after", DecimalType(20, 2)),
    ]
)

_CENT = Decimal("0.01")


def _replay_partition(batches, base: int):
    """Fold the members' histories. A member's stored lines come first, as rows of kind "line"."""
    user, balance, discount, cart = None, Decimal(0), 0, None
    lines: dict[int, int] = {}  # quantities in the newest cart
    prices: dict[int, Decimal] = {}  # prices of its films; films that no longer exist have none
    older = Decimal(0)  # cost of what lies in the member's other carts
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            if r.user_id != user:
                user, lines, prices, older = r.user_id, {}, {}, Decimal(0)
                balance, discount = r.balance or Decimal(0), int(r.discount)
                cart = None if pd.isna(r.cart0) else int(r.cart0)
            movie = None if pd.isna(r.movie_id) else int(r.movie_id)
            if r.price_known:
                prices[movie] = r.price or Decimal(0)
            if r.kind == "line":
                if r.cart_id == cart:
                    lines[movie] = int(r.qty)
                else:
                    older += prices.get(movie, 0) * int(r.qty)
                continue
            status, held, order, total = "OK", None, None, None
            if r.kind == "checkout":
                gross = older + sum(prices.get(m, 0) * q for m, q in lines.items())
                total = (gross * (100 - discount) / 100).quantize(_CENT, rounding=ROUND_HALF_UP)
                if balance < total:
                    status = "INSUFFICIENT_BALANCE"
                elif cart is None:
                    status = "CREATE_ORDER_FAILED"
                else:
                    order, cart = cart, base + int(r.seq)
                    balance -= total
                    lines, older = {}, Decimal(0)
            elif pd.isna(r.qty):
                status = "BAD_REQUEST"
            elif cart is None:
                status = "NOT_FOUND"
            elif movie is None:
                status = "NOT_FOUND" if r.kind == "cart_add" else "MOVIE_NOT_FOUND"
            else:
                op = ADD if r.kind == "cart_add" else REMOVE
                (status,), _, _, exists, left = fold_line(np.array([op]), np.array([int(r.qty)]), movie in lines, lines.get(movie, 0), bool(r.available))
                lines.pop(movie, None)
                if exists:
                    lines[movie] = left
            if r.kind != "checkout" and cart is not None:
                held = lines.get(movie, 0)
            rows.append((int(r.seq), user, r.kind, movie, status, held, order, total, balance))
        if rows:
            yield pd.DataFrame(rows, columns=OUTCOME.names)


def replay_cart_log_with_checkouts(
    log: DataFrame,
    members: DataFrame,
    films: DataFrame,
    baskets: DataFrame,
    basket_lines: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Per cart request and checkout: status, and for cart changes the quantity held after it, for
    checkouts the order id and total, with the balance after it.

    Statuses are those of the cart replay and of checkouts. Requests without an active sender
    are BAD_REQUEST or USER_NOT_FOUND and change nothing. Cart lines of films that no longer
    exist stay in the cart but cost nothing, as in a standalone checkout.
    """
    reqs = attribute(distinct_requests(log, [*CART_ACTIONS, "checkout"]), members).select(
        "seq",
        "user_id",
        F.col("action").alias("kind"),
        "movie_id",
        F.when(F.col("action") == "checkout", F.lit(0)).otherwise(quantity(F.col("body"), F.col("doc"))).alias("qty"),
    )
    film_facts = films.select(
        "movie_id", "price", F.coalesce(F.col("available"), F.lit(False)).alias("available"), F.lit(True).alias("price_known")
    )
    newest = baskets.groupBy("user_id").agg(F.max("cart_id").alias("cart0"))
    user_facts = members.select("user_id", "balance", effective_discount(F.col("discount")).alias("discount")).join(newest, "user_id", "left")
    known = reqs.filter(F.col("user_id").isNotNull())
    stored = (
        basket_lines.dropDuplicates(["cart_id", "movie_id"])
        .join(baskets.select("cart_id", "user_id"), "cart_id")
        .join(known.select("user_id").distinct(), "user_id", "left_semi")
        .select(
            F.lit(None).cast("bigint").alias("seq"), "user_id", F.lit("line").alias("kind"), "movie_id", F.coalesce(F.col("quantity"), F.lit(1)).alias("qty"), "cart_id"
        )
    )
    events = (
        known.unionByName(stored, allowMissingColumns=True)
        .join(film_facts, "movie_id", "left")
        .join(user_facts, "user_id")
        .fillna(False, ["available", "price_known"])
    )
    base = _next_cart_id(baskets, purchases)
    replayed = (
        events.repartition("user_id")
        .sortWithinPartitions("user_id", F.asc_nulls_first("seq"))
        .mapInPandas(lambda it: _replay_partition(it, base), OUTCOME)
    )
    unknown = reqs.filter(F.col("user_id").isNull()).select(
        "seq", "user_id", F.col("kind").alias("action"), "movie_id", F.when(F.col("qty").isNull(), "BAD_REQUEST").otherwise("USER_NOT_FOUND").alias("status")
    )
    return replayed.unionByName(unknown, allowMissingColumns=True)
