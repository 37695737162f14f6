"""The corpus operators applied to whole tables.

Every function takes a session and the folder of the tables, one Parquet file or
folder per table, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import (centroid_clusters, decontamination, item_search, license_scan, line_templates, main_text,
                           near_duplicates, quality_rules, source_mix, token_count, url_filter, web_archive)
from reelhouse.session import Outputs, tune


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    tune(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    return source_mix.words_taken(source_mix.plan_mix(_read(spark, folder, "documents")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs, text_needed=False).select("doc.doc_id", *quality_rules.BASE, "base_failed", "kept")


def count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document. tokenizer: path of a byte-level BPE file; by default the one in TOKENIZER_DIR."""
    with open(_tokenizer(tokenizer), encoding="utf-8") as file:
        return token_count.count_tokens(_read(spark, folder, "documents"), file.read())


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Record type, digest and payload size of every page after archiving and deduplicating all of them."""
    out = Outputs(spark, "pages")
    web_archive.archive_pages(_read(spark, folder, "pages"), out.table_path("fetched"))
    web_archive.deduplicate(spark, out.table_path("fetched"), out.table_path("deduplicated"))
    headers = out.write("headers", web_archive.read_archive(spark, out.table_path("deduplicated"), with_payload=False))
    return web_archive.resolve(headers)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the alignment score."""
    return decontamination.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License texts and names in every document that holds some, one row each."""
    return license_scan.find_licenses(_read(spark, folder, "documents"))


def drop_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring(docs).select("doc_id", "n_lines", "n_dropped", "text")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates.link_documents(_read(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(_read(spark, folder, "pages"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return item_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance and the clusters' inertia."""
    return centroid_clusters.cluster(_read(spark, folder, "embeddings"), Outputs(spark, "clusters"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which rule."""
    return url_filter.judge(_read(spark, folder, "pages"))


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
