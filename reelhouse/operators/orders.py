"""Order reports: the yearly sales listing, order details and members without orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from reelhouse.schemas import MONEY, WIDE_MONEY

SALES_REPORTS_SCHEMA = (
    "order_id bigint, order_ts timestamp_ntz, total decimal(10,2), user_name string, year int, nationality string"
)

LINE_TYPE = ArrayType(
    StructType(
        [
            StructField("movie_id", LongType(), True),
            StructField("title", StringType(), True),
            StructField("price", MONEY, True),
            StructField("quantity", IntegerType(), True),
        ]
    ),
    True,
)


def sales_report(purchases: DataFrame, members: DataFrame, year: int, country: str) -> DataFrame:
    """Orders of one calendar year placed by members of one nationality, oldest first.

    The year is a half-open timestamp range so that it reaches the Parquet scan
    as a pushed filter. Nationality matches exactly (case and spaces count).
    Paid and unpaid orders, inactive and admin members all count.
    """
    start = dt.datetime(int(year), 1, 1)
    end = dt.datetime(int(year) + 1, 1, 1)
    orders = purchases.filter(
        (F.col("order_ts") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("order_ts") < F.lit(end).cast("timestamp_ntz"))
    ).select("order_id", "order_ts", "total", "user_id")
    buyers = members.filter(F.col("nationality") == F.lit(country)).select(
        "user_id", F.col("name").alias("user_name")
    )
    return (
        orders.join(buyers, "user_id")
        .select("order_id", "order_ts", "total", "user_name")
        .orderBy("order_ts", "order_id")
    )


def write_sales_reports(purchases: DataFrame, members: DataFrame, path: str) -> None:
    """Write the sales report of every calendar year and nationality under ``path``.

    Each report has a folder of its own (year, then nationality), so one can be read
    alone. Orders are dealt out in ranges of the reports' own order: a report may span
    several files, which follow one another, and no task has to hold a large one.
    """
    buyers = members.filter(F.col("nationality").isNotNull()).select(
        "user_id", F.col("name").alias("user_name"), F.coalesce("nationality", F.lit("")).alias("nationality")
    )
    order = ["year", "nationality", "order_ts", "order_id"]
    (
        purchases.select("order_id", "order_ts", "total", "user_id", F.year("order_ts").alias("year"))
        .join(buyers, "user_id")
        .select("order_id", "order_ts", "total", "user_name", "year", "nationality")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.partitionBy("year", "nationality")
        .parquet(path)
    )


def read_sales_reports(spark: SparkSession, path: str) -> DataFrame:
    """All reports under ``path`` with their year and nationality, text kept as it was stored."""
    reports = spark.read.schema(SALES_REPORTS_SCHEMA).parquet(path)
    return reports.withColumn("nationality", F.coalesce("nationality", F.lit("")))  # empty text names no folder


def sales_report_index(reports: DataFrame) -> DataFrame:
    """Number of orders and revenue of every report."""
    return reports.groupBy("year", "nationality").agg(
        F.count("*").alias("orders"), F.sum("total").cast(WIDE_MONEY).alias("revenue")
    )


def customers_without_orders(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members whose id appears in no order; admins and inactive members count."""
    return members.join(purchases.select("user_id"), "user_id", "left_anti").select(
        "user_id", "name", "balance"
    )


def order_lines(purchase_lines: DataFrame, films: DataFrame) -> DataFrame:
    """Per order: its lines whose film exists, at today's prices, sorted by movie id."""
    priced = purchase_lines.select("order_id", "movie_id", "quantity").join(
        films.select("movie_id", "title", "price"), "movie_id"
    )
    return priced.groupBy("order_id").agg(
        F.sort_array(
            F.collect_list(F.struct("movie_id", "title", "price", "quantity"))
        ).alias("lines")
    )


def order_details(purchases: DataFrame, purchase_lines: DataFrame, films: DataFrame) -> DataFrame:
    """Every order with buyer, total, date and its list of films; ``[]`` when it has none."""
    lines = order_lines(purchase_lines, films)
    return purchases.join(lines, "order_id", "left").select(
        "order_id",
        "user_id",
        "total",
        "order_ts",
        F.coalesce(F.col("lines"), F.array().cast(LINE_TYPE)).alias("lines"),
    )


def orders_as_json(purchases: DataFrame, purchase_lines: DataFrame, films: DataFrame) -> DataFrame:
    """One JSON object per order with its lines; NULL values are kept as JSON null."""
    lines = order_lines(purchase_lines, films)
    doc = F.struct(
        "order_id",
        "user_id",
        "total",
        F.substring(F.col("order_ts").cast("string"), 1, 19).alias("order_ts"),
        "paid",
        F.coalesce(F.col("lines"), F.array().cast(LINE_TYPE)).alias("lines"),
    )
    return purchases.join(lines, "order_id", "left").select(
        "order_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("json")
    )


# Expected-result SQL (DuckDB dialect) for the reports with their default parameters.

SALES_REPORT_2024_VELORIA_SQL = """
SELECT p.order_id, p.order_ts, p.total, m.name AS user_name
FROM purchases p JOIN members m ON m.user_id = p.user_id
WHERE p.order_ts >= TIMESTAMP '2024-01-01' AND p.order_ts < TIMESTAMP '2025-01-01'
  AND m.nationality = 'Veloria'
ORDER BY p.order_ts, p.order_id
"""

SALES_REPORT_INDEX_SQL = """
SELECT CAST(year(p.order_ts) AS INTEGER) AS year, m.nationality, count(*) AS orders,
       CAST(sum(p.total) AS DECIMAL(20,2)) AS revenue
FROM purchases p JOIN members m ON m.user_id = p.user_id
WHERE m.nationality IS NOT NULL AND p.order_ts IS NOT NULL GROUP BY ALL
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT m.user_id, m.name, m.balance FROM members m
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = m.user_id)
"""
