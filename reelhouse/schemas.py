"""Declared schemas of the store and document-library tables.

Every table is read with one of these schemas; no type is ever inferred.
Money and ratings are decimal(10,2), ids are 64-bit, member ids are UUID
text and timestamps are local wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
WIDE_MONEY = DecimalType(20, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FILMS = _struct(
    ("movie_id", LongType()),
    ("title", StringType()),
    ("description", StringType()),
    ("year", IntegerType()),
    ("genre", StringType()),
    ("price", MONEY),
    ("rating", MONEY),
    ("stock", IntegerType()),
    ("votes", IntegerType()),
    ("available", BooleanType()),
)

PERFORMERS = _struct(("actor_id", LongType()), ("name", StringType()))

FILM_CAST = _struct(("actor_id", LongType()), ("movie_id", LongType()))

MEMBERS = _struct(
    ("user_id", StringType()),
    ("name", StringType()),
    ("password_hash", StringType()),
    ("token", StringType()),
    ("nationality", StringType()),
    ("discount", IntegerType()),
    ("balance", MONEY),
    ("is_admin", BooleanType()),
    ("active", BooleanType()),
)

BASKETS = _struct(("cart_id", LongType()), ("user_id", StringType()), ("total", MONEY))

BASKET_LINES = _struct(
    ("cart_id", LongType()), ("movie_id", LongType()), ("quantity", IntegerType())
)

PURCHASES = _struct(
    ("order_id", LongType()),
    ("user_id", StringType()),
    ("total", MONEY),
    ("order_ts", TimestampNTZType()),
    ("paid", BooleanType()),
)

PURCHASE_LINES = _struct(
    ("order_id", LongType()), ("movie_id", LongType()), ("quantity", IntegerType())
)

FILM_RATINGS = _struct(
    ("user_id", StringType()), ("movie_id", LongType()), ("rating", MONEY)
)

REQUEST_LOG = _struct(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("token", StringType()),
    ("action", StringType()),
    ("movie_id", LongType()),
    ("order_id", LongType()),
    ("body", StringType()),
)

LIBRARY_FILES = _struct(
    ("owner_id", StringType()),
    ("name", StringType()),
    ("visibility", StringType()),
    ("content", StringType()),
)

FILE_REQUESTS = _struct(
    ("seq", LongType()),
    ("ts", TimestampNTZType()),
    ("action", StringType()),
    ("owner_id", StringType()),
    ("name", StringType()),
    ("token", StringType()),
    ("share_token", StringType()),
    ("content", StringType()),
    ("visibility", StringType()),
    ("minutes", IntegerType()),
)

TABLES: dict[str, StructType] = {
    "films": FILMS,
    "performers": PERFORMERS,
    "film_cast": FILM_CAST,
    "members": MEMBERS,
    "baskets": BASKETS,
    "basket_lines": BASKET_LINES,
    "purchases": PURCHASES,
    "purchase_lines": PURCHASE_LINES,
    "film_ratings": FILM_RATINGS,
    "request_log": REQUEST_LOG,
    "library_files": LIBRARY_FILES,
    "file_requests": FILE_REQUESTS,
}

# The nine tables of the store proper, in dependency order (parents first).
STORE_TABLES = [
    "films",
    "performers",
    "film_cast",
    "members",
    "baskets",
    "basket_lines",
    "purchases",
    "purchase_lines",
    "film_ratings",
]

# Column defaults of the store schema: a NULL in these columns means the default.
DEFAULTS: dict[str, dict[str, str]] = {
    "films": {"stock": "0", "votes": "0", "available": "true"},
    "members": {
        "discount": "0",
        "balance": "0.00",
        "is_admin": "false",
        "active": "true",
    },
    "baskets": {"total": "0.00"},
    "basket_lines": {"quantity": "1"},
    "purchase_lines": {"quantity": "1"},
    "purchases": {"paid": "false"},
}

# Primary keys of the store tables.
KEYS: dict[str, list[str]] = {
    "films": ["movie_id"],
    "performers": ["actor_id"],
    "film_cast": ["actor_id", "movie_id"],
    "members": ["user_id"],
    "baskets": ["cart_id"],
    "basket_lines": ["cart_id", "movie_id"],
    "purchases": ["order_id"],
    "purchase_lines": ["order_id", "movie_id"],
    "film_ratings": ["user_id", "movie_id"],
}

# Columns that may never be NULL (besides the keys).
REQUIRED: dict[str, list[str]] = {
    "films": ["title"],
    "performers": ["name"],
    "members": ["name", "password_hash"],
    "purchases": ["total", "order_ts"],
}

# Character limits of the text columns, as declared by the store schema.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "members": {
        "user_id": 37,
        "name": 255,
        "password_hash": 255,
        "token": 255,
        "nationality": 255,
    },
    "films": {"title": 255, "description": 1023, "genre": 100},
    "performers": {"name": 255},
    "baskets": {"user_id": 37},
    "purchases": {"user_id": 37},
    "film_ratings": {"user_id": 37},
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("film_ratings", "user_id", "members", "user_id"),
    ("film_ratings", "movie_id", "films", "movie_id"),
    ("film_cast", "actor_id", "performers", "actor_id"),
    ("film_cast", "movie_id", "films", "movie_id"),
    ("baskets", "user_id", "members", "user_id"),
    ("basket_lines", "cart_id", "baskets", "cart_id"),
    ("basket_lines", "movie_id", "films", "movie_id"),
    ("purchases", "user_id", "members", "user_id"),
    ("purchase_lines", "order_id", "purchases", "order_id"),
    ("purchase_lines", "movie_id", "films", "movie_id"),
]
