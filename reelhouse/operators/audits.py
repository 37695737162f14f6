"""Integrity audits of the store: keys, required values, text limits, orphans and stock.

Every check is an aggregate; child rows are counted per referenced key before
they meet the parent table, so a key referenced by a large share of rows is
combined on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.carts import gross_by_cart
from reelhouse.operators.ratings import film_stats
from reelhouse.schemas import WIDE_MONEY


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: duplicate keys, NULLs in required columns and over-long text."""
    parts = []
    for table, key in schemas.KEYS.items():
        df = tables[table]
        dup = (
            df.groupBy(*key)
            .agg(F.count("*").alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("violations"))
        )
        parts.append(
            dup.select(
                F.lit(table).alias("table_name"),
                F.lit("duplicate_key").alias("check_name"),
                F.lit(",".join(key)).alias("column_name"),
                F.col("violations").cast("bigint").alias("violations"),
            )
        )
    per_table: dict[str, list[tuple[str, str, object]]] = {}
    for table, cols in schemas.REQUIRED.items():
        for c in cols:
            per_table.setdefault(table, []).append(("not_null", c, F.col(c).isNull()))
    for table, limits in schemas.TEXT_LIMITS.items():
        for c, limit in limits.items():
            per_table.setdefault(table, []).append(
                ("too_long", c, F.char_length(F.col(c)) > F.lit(limit))
            )
    for table, checks in per_table.items():
        counts = tables[table].agg(
            *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
        )
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check_name"),
                        F.lit(col).alias("column_name"),
                        F.col(f"c{i}").cast("bigint").alias("violations"),
                    )
                    for i, (check, col, _) in enumerate(checks)
                ]
            )
        ).alias("r")
        parts.append(
            counts.select(stacked).select(
                F.lit(table).alias("table_name"), "r.check_name", "r.column_name", "r.violations"
            )
        )
    return _union(parts)


def audit_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: child rows whose non-NULL reference has no parent."""
    parts = []
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        per_value = (
            tables[child]
            .filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("ref"))
            .agg(F.count("*").alias("n"))
        )
        parents = tables[parent].select(F.col(pcol).alias("ref"))
        missing = per_value.join(parents, "ref", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans")
        )
        parts.append(
            missing.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphans",
            )
        )
    return _union(parts)


def quantities_per_film(lines: DataFrame, name: str) -> DataFrame:
    """Units per film in a set of lines (NULL quantities as 1)."""
    return lines.groupBy("movie_id").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(1))).cast("bigint").alias(name)
    )


def reconcile_stock(films: DataFrame, basket_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Per film: current stock, units in carts, units sold and the implied opening stock."""
    return (
        films.select("movie_id", F.coalesce(F.col("stock"), F.lit(0)).alias("stock"))
        .join(quantities_per_film(basket_lines, "in_carts"), "movie_id", "left")
        .join(quantities_per_film(purchase_lines, "sold"), "movie_id", "left")
        .select(
            "movie_id",
            "stock",
            F.coalesce(F.col("in_carts"), F.lit(0)).cast("bigint").alias("in_carts"),
            F.coalesce(F.col("sold"), F.lit(0)).cast("bigint").alias("sold"),
        )
        .withColumn("opening", F.col("stock") + F.col("in_carts") + F.col("sold"))
    )


def audit_stored_totals(
    films: DataFrame, film_ratings: DataFrame, baskets: DataFrame, basket_lines: DataFrame
) -> DataFrame:
    """Stored film ratings, vote counts and cart totals that differ from the rows they sum up.

    One row per differing value: where it is, as ``stored`` and as it should be
    (``actual``). A stored NULL counts as 0.
    """
    rated = films.select("movie_id", "rating", "votes").join(
        film_stats(film_ratings).withColumnsRenamed({"rating": "actual_rating", "votes": "actual_votes"}), "movie_id", "left"
    )
    film_values = rated.select(
        F.col("movie_id").alias("id"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(name).cast(WIDE_MONEY).alias("stored"),
                        F.coalesce(F.col(f"actual_{name}"), F.lit(0)).cast(WIDE_MONEY).alias("actual"),
                    )
                    for name in ("rating", "votes")
                ]
            )
        ).alias("value"),
    ).select(F.lit("films").alias("table_name"), "value.column_name", "id", "value.stored", "value.actual")
    totals = baskets.select("cart_id", "total").join(gross_by_cart(basket_lines, films), "cart_id", "left").select(
        F.lit("baskets").alias("table_name"),
        F.lit("total").alias("column_name"),
        F.col("cart_id").alias("id"),
        F.col("total").cast(WIDE_MONEY).alias("stored"),
        F.coalesce(F.col("gross"), F.lit(0)).cast(WIDE_MONEY).alias("actual"),
    )
    return film_values.unionByName(totals).filter(F.coalesce(F.col("stored"), F.lit(0)) != F.col("actual"))


def movie_reference_counts(
    films: DataFrame, basket_lines: DataFrame, purchase_lines: DataFrame
) -> DataFrame:
    """Per film: cart lines and order lines that name it (0 when none)."""
    carts = basket_lines.groupBy("movie_id").agg(F.count("*").alias("cart_lines"))
    orders = purchase_lines.groupBy("movie_id").agg(F.count("*").alias("order_lines"))
    return (
        films.select("movie_id")
        .join(carts, "movie_id", "left")
        .join(orders, "movie_id", "left")
        .select(
            "movie_id",
            F.coalesce(F.col("cart_lines"), F.lit(0)).cast("bigint").alias("cart_lines"),
            F.coalesce(F.col("order_lines"), F.lit(0)).cast("bigint").alias("order_lines"),
        )
    )


# Expected-result SQL (DuckDB dialect).

AUDIT_STORED_TOTALS_SQL = """
WITH r AS (
  SELECT movie_id, sum(CAST(round(rating * 100) AS HUGEINT)) AS cents, count(rating) AS n, count(DISTINCT user_id) AS voters
  FROM film_ratings GROUP BY movie_id
), t AS (
  SELECT l.cart_id, sum(CAST(round(coalesce(f.price, 0) * 100) AS HUGEINT) * coalesce(l.quantity, 1)) AS cents
  FROM basket_lines l JOIN films f ON f.movie_id = l.movie_id GROUP BY l.cart_id
), found AS (
  SELECT 'films' AS table_name, 'rating' AS column_name, f.movie_id AS id, CAST(f.rating AS DECIMAL(20,2)) AS stored,
         CAST(CASE WHEN coalesce(r.n, 0) = 0 THEN 0
                   ELSE sign(r.cents) * ((2 * abs(r.cents) + r.n) // (2 * r.n)) * 0.01 END AS DECIMAL(20,2)) AS actual
  FROM films f LEFT JOIN r ON r.movie_id = f.movie_id
  UNION ALL
  SELECT 'films', 'votes', f.movie_id, CAST(f.votes AS DECIMAL(20,2)), CAST(coalesce(r.voters, 0) AS DECIMAL(20,2))
  FROM films f LEFT JOIN r ON r.movie_id = f.movie_id
  UNION ALL
  SELECT 'baskets', 'total', b.cart_id, CAST(b.total AS DECIMAL(20,2)), CAST(coalesce(t.cents, 0) * 0.01 AS DECIMAL(20,2))
  FROM baskets b LEFT JOIN t ON t.cart_id = b.cart_id
)
SELECT * FROM found WHERE coalesce(stored, 0) <> actual
"""

RECONCILE_STOCK_SQL = """
SELECT f.movie_id, CAST(coalesce(f.stock, 0) AS INTEGER) AS stock,
       CAST(coalesce(c.q, 0) AS BIGINT) AS in_carts, CAST(coalesce(s.q, 0) AS BIGINT) AS sold,
       CAST(coalesce(f.stock, 0) + coalesce(c.q, 0) + coalesce(s.q, 0) AS BIGINT) AS opening
FROM films f
LEFT JOIN (SELECT movie_id, sum(coalesce(quantity, 1)) AS q FROM basket_lines GROUP BY movie_id) c
  ON c.movie_id = f.movie_id
LEFT JOIN (SELECT movie_id, sum(coalesce(quantity, 1)) AS q FROM purchase_lines GROUP BY movie_id) s
  ON s.movie_id = f.movie_id
"""

MOVIE_REFERENCE_COUNTS_SQL = """
SELECT f.movie_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS cart_lines, CAST(coalesce(o.n, 0) AS BIGINT) AS order_lines
FROM films f
LEFT JOIN (SELECT movie_id, count(*) AS n FROM basket_lines GROUP BY movie_id) c ON c.movie_id = f.movie_id
LEFT JOIN (SELECT movie_id, count(*) AS n FROM purchase_lines GROUP BY movie_id) o ON o.movie_id = f.movie_id
"""

AUDIT_ORPHANS_SQL = """
SELECT 'film_ratings' AS child_table, 'user_id' AS child_column, 'members' AS parent_table,
       (SELECT count(*) FROM film_ratings c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL)) AS orphans
UNION ALL SELECT 'film_ratings', 'movie_id', 'films',
       (SELECT count(*) FROM film_ratings c WHERE c.movie_id IS NOT NULL AND c.movie_id NOT IN (SELECT movie_id FROM films WHERE movie_id IS NOT NULL))
UNION ALL SELECT 'film_cast', 'actor_id', 'performers',
       (SELECT count(*) FROM film_cast c WHERE c.actor_id IS NOT NULL AND c.actor_id NOT IN (SELECT actor_id FROM performers WHERE actor_id IS NOT NULL))
UNION ALL SELECT 'film_cast', 'movie_id', 'films',
       (SELECT count(*) FROM film_cast c WHERE c.movie_id IS NOT NULL AND c.movie_id NOT IN (SELECT movie_id FROM films WHERE movie_id IS NOT NULL))
UNION ALL SELECT 'baskets', 'user_id', 'members',
       (SELECT count(*) FROM baskets c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL))
UNION ALL SELECT 'basket_lines', 'cart_id', 'baskets',
       (SELECT count(*) FROM basket_lines c WHERE c.cart_id IS NOT NULL AND c.cart_id NOT IN (SELECT cart_id FROM baskets WHERE cart_id IS NOT NULL))
UNION ALL SELECT 'basket_lines', 'movie_id', 'films',
       (SELECT count(*) FROM basket_lines c WHERE c.movie_id IS NOT NULL AND c.movie_id NOT IN (SELECT movie_id FROM films WHERE movie_id IS NOT NULL))
UNION ALL SELECT 'purchases', 'user_id', 'members',
       (SELECT count(*) FROM purchases c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL))
UNION ALL SELECT 'purchase_lines', 'order_id', 'purchases',
       (SELECT count(*) FROM purchase_lines c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL))
UNION ALL SELECT 'purchase_lines', 'movie_id', 'films',
       (SELECT count(*) FROM purchase_lines c WHERE c.movie_id IS NOT NULL AND c.movie_id NOT IN (SELECT movie_id FROM films WHERE movie_id IS NOT NULL))
"""
