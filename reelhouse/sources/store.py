"""Reading the store's tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of one table, typed by its declared schema (never inferred).

    The Parquet reader prunes columns and pushes filters down, so callers
    select and filter as usual and only what they use is read.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Store:
    """The store and document-library tables of one folder, loaded lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def films(self) -> DataFrame:
        return self.table("films")

    @cached_property
    def performers(self) -> DataFrame:
        return self.table("performers")

    @cached_property
    def film_cast(self) -> DataFrame:
        return self.table("film_cast")

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def baskets(self) -> DataFrame:
        return self.table("baskets")

    @cached_property
    def basket_lines(self) -> DataFrame:
        return self.table("basket_lines")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return self.table("purchase_lines")

    @cached_property
    def film_ratings(self) -> DataFrame:
        return self.table("film_ratings")

    @cached_property
    def request_log(self) -> DataFrame:
        return self.table("request_log")

    @cached_property
    def library_files(self) -> DataFrame:
        return self.table("library_files")

    @cached_property
    def file_requests(self) -> DataFrame:
        return self.table("file_requests")


def fill_defaults(name: str, df: DataFrame) -> DataFrame:
    """Replace NULLs in defaulted columns by the column default; other NULLs stay."""
    from pyspark.sql import functions as F

    defaults = schemas.DEFAULTS.get(name, {})
    types = {f.name: f.dataType for f in schemas.TABLES[name].fields}
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(types[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def load_store_tables(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Load the nine store tables with declared types and write typed tables.

    Each table is read with its declared schema, exact repeated rows are
    written once, NULLs in defaulted columns take the default, and every other
    row is kept, even rows that break keys or references. Returns one row per
    table with rows read and rows written.
    """
    from pyspark.sql import functions as F

    reports = []
    for name in schemas.STORE_TABLES:
        raw = read_table(spark, root, name)
        distinct = raw.distinct()
        fill_defaults(name, distinct).write.mode("errorifexists").parquet(f"{out_path}/{name}")
        written = spark.read.parquet(f"{out_path}/{name}")
        read_count = raw.agg(F.count("*").alias("rows_read")).withColumn("table_name", F.lit(name))
        written_count = written.agg(F.count("*").alias("rows_written")).withColumn(
            "table_name", F.lit(name)
        )
        reports.append(
            read_count.join(written_count, "table_name").select("table_name", "rows_read", "rows_written")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
