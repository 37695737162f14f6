"""The store's request log as typed, de-duplicated, attributed commands.

Each logged API call becomes one row per distinct ``seq`` (a repeated delivery
is a copy of the same row), typed from its JSON body and tagged with the member
whose token sent it. Every change job starts from these helpers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import body as B

ADMIN_ACTIONS = (
    "add_movie",
    "patch_movie",
    "retire_movie",
    "register",
    "patch_user",
    "close_account",
    "set_discount",
    "clear_discount",
    "purge_country",
)

CART_ACTIONS = ("cart_add", "cart_remove")

INT_MAX = 2147483647


def distinct_requests(log: DataFrame, actions: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct seq, optionally restricted to some actions.

    Rows sharing a seq are copies of one delivery, so any of them stands for it.
    The action filter is applied first so that it reaches the Parquet scan.
    ``doc`` is the parsed body; as a column of its own it is parsed once, however
    many fields are read from it, and not at all where nothing reads it.
    """
    if actions is not None:
        log = log.filter(F.col("action").isin(*actions))
    return log.dropDuplicates(["seq"]).withColumn("doc", B.parse(F.col("body")))


def active(c: str = "active") -> Column:
    """Members are active unless the flag is false (NULL means active)."""
    return F.coalesce(F.col(c), F.lit(True))


def token_owners(members: DataFrame) -> DataFrame:
    """One row per login token: the smallest active member id holding it and that
    member's admin flag. Tokens are matched exactly, so NULL tokens never match."""
    return (
        members.filter(active() & F.col("token").isNotNull())
        .groupBy("token")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min_by(F.coalesce(F.col("is_admin"), F.lit(False)), F.col("user_id")).alias(
                "is_admin"
            ),
        )
    )


def attribute(requests: DataFrame, members: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Add ``user_id`` and ``is_admin`` of the member who sent each request.

    ``details`` has one row per ``user_id``, whose other columns are added too. They meet the
    members first, so the requests, which are many more, are shuffled once for both.

    Requests are skewed by sender: one reseller sends a large share, and many have no
    token. Adaptive execution measures the partitions of this join and splits those that
    a busy sender fills into as many tasks as their size asks for, copying the sender's one row.
    """
    owners = token_owners(members) if details is None else token_owners(members).join(details, "user_id", "left")
    # The key is computed anew, as only sides that were shuffled for the join itself are split.
    return requests.join(owners.withColumn("token", F.concat("token", F.lit(""))), "token", "left")


def is_authorised_admin() -> Column:
    return F.coalesce(F.col("is_admin"), F.lit(False)) & F.col("user_id").isNotNull()


def quantity(body: Column, doc: Column) -> Column:
    """Quantity of a cart request with this body and parsed body, NULL when invalid.

    Missing, JSON null or a NULL body mean 1; a JSON integer or text of an
    optional sign and digits (outer spaces allowed) gives its value; anything
    else, a value below 1, or a body that is not a JSON object, is invalid.
    """
    q = B.field(doc, "quantity")
    value = (
        F.when(body.isNotNull() & ~B.is_object(doc), F.lit(None).cast("bigint"))
        .when(body.isNull() | q.isNull() | F.is_variant_null(q), F.lit(1).cast("bigint"))
        .when(B.is_integer(q), B.as_long(q))
        .when(B.is_text(q), B.text_int(B.as_text(q)))
    )
    return F.when((value >= 1) & (value <= INT_MAX), value.cast("int"))


def body_ok(body: Column, doc: Column) -> Column:
    """A body is acceptable when it is absent or a JSON object."""
    return body.isNull() | B.is_object(doc)


def ingest(log: DataFrame, members: DataFrame) -> DataFrame:
    """Typed and validated request log, one row per distinct seq.

    ``status`` is the first that applies: BAD_REQUEST (body neither NULL nor a
    JSON object, or an invalid cart quantity), USER_NOT_FOUND (no active member
    holds the token), FORBIDDEN (an admin action from a non-admin), else OK.
    """
    reqs = attribute(distinct_requests(log), members)
    is_cart = F.col("action").isin(*CART_ACTIONS)
    reqs = reqs.withColumn("quantity", F.when(is_cart, quantity(F.col("body"), F.col("doc"))))
    status = (
        F.when(~body_ok(F.col("body"), F.col("doc")) | (is_cart & F.col("quantity").isNull()), "BAD_REQUEST")
        .when(F.col("user_id").isNull(), "USER_NOT_FOUND")
        .when(
            F.col("action").isin(*ADMIN_ACTIONS) & ~F.coalesce(F.col("is_admin"), F.lit(False)),
            "FORBIDDEN",
        )
        .otherwise("OK")
    )
    return reqs.select(
        "seq",
        "ts",
        "action",
        "user_id",
        F.when(F.col("user_id").isNotNull(), F.coalesce(F.col("is_admin"), F.lit(False))).alias(
            "is_admin"
        ),
        "movie_id",
        "quantity",
        status.alias("status"),
    )
