"""Runnable store jobs: each reads the tables of one folder and returns its result.

Every job takes a session and the folder holding the tables (one Parquet file
per table), runs over whole tables and returns a DataFrame. Jobs that change
tables write every changed table, and their per-request outcomes, to a fresh
folder under the session's shared checkpoint folder and return the written
result read back, so the work is done once and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import audits, carts, catalog, members, orders, ratings, requests, visits
from reelhouse.session import Outputs, tune
from reelhouse.sources.store import Store


def _store(spark: SparkSession, root: str) -> Store:
    tune(spark)
    return Store(spark, root)


# ---------------------------------------------------------------- catalogue


def available_movies(spark: SparkSession, root: str) -> DataFrame:
    return catalog.available_movies(_store(spark, root).films)


def movies_by_id(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return catalog.movies_by_id(s.request_log, s.films)


def search_title(spark: SparkSession, root: str, text: str = "lo_") -> DataFrame:
    return catalog.search_title(_store(spark, root).films, text)


def search_year(spark: SparkSession, root: str, year: int = 1999) -> DataFrame:
    return catalog.search_year(_store(spark, root).films, year)


def search_genre(spark: SparkSession, root: str, text: str = "dra") -> DataFrame:
    return catalog.search_genre(_store(spark, root).films, text)


def movies_by_actor(spark: SparkSession, root: str, text: str = "ren") -> DataFrame:
    s = _store(spark, root)
    return catalog.movies_by_actor(s.films, s.film_cast, s.performers, text)


def _most_cast_names(s: Store, k: int = 2) -> str:
    """The names of the ``k`` performers in the most films, stripped and comma-joined.

    This is a top-k of at most ``k`` rows, so bringing it to the driver is bounded.
    """
    top = catalog.most_cast_performers(s.film_cast, s.performers, k).collect()
    return ", ".join((r["name"] or "").strip() for r in top)


def movies_with_all_actors(spark: SparkSession, root: str, names: str | None = None) -> DataFrame:
    s = _store(spark, root)
    names = _most_cast_names(s) if names is None else names
    return catalog.movies_with_all_actors(s.films, s.film_cast, s.performers, names)


def search_movies(
    spark: SparkSession,
    root: str,
    title: str | None = "e",
    year: int | None = 1999,
    genre: str | None = "a",
    actor: str | None = "e",
    n: int | None = 20,
) -> DataFrame:
    s = _store(spark, root)
    return catalog.search_movies(s.films, s.film_cast, s.performers, title, year, genre, actor, n)


def top_movies(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return catalog.top_movies(_store(spark, root).films, n)


def top_movies_with_all_actors(
    spark: SparkSession, root: str, names: str | None = None, n: int = 5
) -> DataFrame:
    s = _store(spark, root)
    names = _most_cast_names(s) if names is None else names
    return catalog.top_movies_with_all_actors(s.films, s.film_cast, s.performers, names, n)


# ---------------------------------------------------------------- ratings


def movie_rating_avg(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return ratings.movie_rating_avg(s.films, s.film_ratings)


def movie_vote_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return ratings.movie_vote_counts(s.films, s.film_ratings)


def refresh_movie_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    out = Outputs(spark, "refresh_movie_ratings")
    films = out.write("films", ratings.refresh_films(s.films, s.film_ratings))
    return ratings.refreshed_ratings(films)


# ---------------------------------------------------------------- reports


def sales_report(spark: SparkSession, root: str, year: int = 2024, country: str = "Veloria") -> DataFrame:
    s = _store(spark, root)
    return orders.sales_report(s.purchases, s.members, year, country)


def publish_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales report of every year and nationality; return an index of them."""
    s = _store(spark, root)
    out = Outputs(spark, "publish_sales_reports")
    orders.write_sales_reports(s.purchases, s.members, out.table_path("reports"))
    return out.write("index", orders.sales_report_index(orders.read_sales_reports(spark, out.table_path("reports"))))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return orders.customers_without_orders(s.members, s.purchases)


def order_details(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return orders.order_details(s.purchases, s.purchase_lines, s.films)


def export_orders_json(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON object per order as JSON-lines text and return (order_id, json)."""
    s = _store(spark, root)
    out = Outputs(spark, "export_orders_json")
    docs = out.write("orders", orders.orders_as_json(s.purchases, s.purchase_lines, s.films))
    docs.select("json").write.text(out.table_path("orders_jsonl"))
    return docs


def cart_contents(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return carts.cart_contents(s.members, s.baskets, s.basket_lines, s.films)


def cart_status(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return carts.cart_status(s.members, s.baskets, s.basket_lines, s.films)


def cart_gross_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return carts.cart_gross_totals(s.baskets, s.basket_lines, s.films)


def cart_net_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return carts.cart_net_totals(s.members, s.baskets, s.basket_lines, s.films)


def user_attributes(spark: SparkSession, root: str) -> DataFrame:
    return members.user_attributes(_store(spark, root).members)


def users_by_name(spark: SparkSession, root: str) -> DataFrame:
    return members.users_by_name(_store(spark, root).members)


def users_per_country(spark: SparkSession, root: str) -> DataFrame:
    return members.users_per_country(_store(spark, root).members)


def user_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return members.user_activity_counts(s.members, s.baskets, s.basket_lines, s.purchases)


def rows_of_country(spark: SparkSession, root: str, country: str = "VELORIA") -> DataFrame:
    s = _store(spark, root)
    return members.rows_of_country(
        s.members, s.baskets, s.basket_lines, s.purchases, s.purchase_lines, s.film_ratings, country
    )


def movie_reference_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return audits.movie_reference_counts(s.films, s.basket_lines, s.purchase_lines)


def reconcile_stock(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return audits.reconcile_stock(s.films, s.basket_lines, s.purchase_lines)


def audit_stored_totals(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    return audits.audit_stored_totals(s.films, s.film_ratings, s.baskets, s.basket_lines)


def _store_tables(s: Store) -> dict[str, DataFrame]:
    from reelhouse.schemas import STORE_TABLES

    return {name: s.table(name) for name in STORE_TABLES}


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_constraints(_store_tables(_store(spark, root)))


def audit_orphans(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_orphans(_store_tables(_store(spark, root)))


# ---------------------------------------------------------------- request log


def ingest_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed request table plus a quarantine of every request that is not OK."""
    s = _store(spark, root)
    out = Outputs(spark, "ingest_request_log")
    typed = out.write("requests", requests.ingest(s.request_log, s.members))
    out.write("quarantine", typed.filter(F.col("status") != "OK"))
    return typed


def shopping_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every member's visits, with how far each one got."""
    s = _store(spark, root)
    return visits.shopping_visits(s.request_log, s.members)


# ---------------------------------------------------------------- changes

# Namespace of the document library and member tokens (version 5 UUIDs).
LIBRARY_NAMESPACE = "9d3c51e2-4a7f-4c88-b1e6-0f2a7c5d8e13"


def _publish(
    spark: SparkSession,
    job: str,
    changed: dict[str, DataFrame],
    result_key: str = "result",
    out: Outputs | None = None,
) -> DataFrame:
    """Write every changed table, its columns in their declared order, and the result to one fresh folder; return the result.

    What the job has written to ``out`` under the same name already is not written again.
    """
    out = out or Outputs(spark, job)
    for name, df in changed.items():
        if name == result_key or name in out.written:
            continue
        if name in schemas.TABLES:
            df = df.select(*schemas.TABLES[name].names)
        out.write(name, df)
    return changed[result_key] if result_key in out.written else out.write(result_key, changed[result_key])


def cart_line_lookup(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import cart_requests

    s = _store(spark, root)
    return cart_requests.cart_line_lookup(s.request_log, s.members, s.baskets, s.basket_lines)


def cart_add_once(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import cart_requests

    s = _store(spark, root)
    out = Outputs(spark, "cart_add_once")
    changed = cart_requests.cart_add_once(s.request_log, s.members, s.baskets, s.basket_lines, persist=out.write)
    return _publish(spark, "cart_add_once", changed, out=out)


def apply_cart_requests(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import cart_requests

    s = _store(spark, root)
    out = Outputs(spark, "apply_cart_requests")
    changed = cart_requests.apply_cart_requests(
        s.request_log, s.members, s.baskets, s.basket_lines, s.films, persist=out.write
    )
    return _publish(spark, "apply_cart_requests", changed, out=out)


def adjust_balances(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import accounts

    s = _store(spark, root)
    return _publish(spark, "adjust_balances", accounts.adjust_balances(s.request_log, s.members))


def apply_credit_requests(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import accounts

    s = _store(spark, root)
    return _publish(spark, "apply_credit_requests", accounts.apply_credit_requests(s.request_log, s.members))


def set_discounts(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import accounts

    s = _store(spark, root)
    return _publish(spark, "set_discounts", accounts.set_discounts(s.request_log, s.members))


def register_users(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    from reelhouse.operators import accounts

    s = _store(spark, root)
    return _publish(
        spark,
        "register_users",
        accounts.register_users(s.request_log, s.members, s.baskets, s.purchases, namespace),
    )


def patch_users(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import accounts

    s = _store(spark, root)
    return _publish(spark, "patch_users", accounts.patch_users(s.request_log, s.members))


def close_accounts(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import accounts

    s = _store(spark, root)
    return _publish(
        spark,
        "close_accounts",
        accounts.close_accounts(
            s.request_log, s.members, s.baskets, s.basket_lines, s.purchases, s.film_ratings
        ),
    )


def add_movies(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import movie_admin

    s = _store(spark, root)
    return _publish(spark, "add_movies", movie_admin.add_movies(s.request_log, s.members, s.films))


def patch_movies(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import movie_admin

    s = _store(spark, root)
    return _publish(spark, "patch_movies", movie_admin.patch_movies(s.request_log, s.members, s.films))


def retire_movies(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import movie_admin

    s = _store(spark, root)
    changed = movie_admin.retire_movies(
        s.request_log, s.members, s.films, s.basket_lines, s.purchase_lines, s.film_cast, s.film_ratings
    )
    changed.pop("acted")
    return _publish(spark, "retire_movies", changed)


def apply_rating_requests(spark: SparkSession, root: str) -> DataFrame:
    s = _store(spark, root)
    out = Outputs(spark, "apply_rating_requests")
    changed = ratings.apply_rating_requests(s.request_log, s.members, s.films, s.film_ratings, out.write)
    return _publish(spark, "apply_rating_requests", changed, out=out)


def run_checkouts(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import checkout

    s = _store(spark, root)
    out = Outputs(spark, "run_checkouts")
    changed = checkout.run_checkouts(
        s.request_log, s.members, s.baskets, s.basket_lines, s.films, s.purchases, out.write
    )
    return _publish(spark, "run_checkouts", changed, out=out)


def apply_payment_requests(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import checkout

    s = _store(spark, root)
    return _publish(
        spark,
        "apply_payment_requests",
        checkout.apply_payment_requests(s.request_log, s.purchases, s.members, s.baskets, s.basket_lines),
    )


def purge_country(spark: SparkSession, root: str, country: str = "veloria") -> DataFrame:
    from reelhouse.operators import deletion

    s = _store(spark, root)
    return _publish(
        spark,
        "purge_country",
        deletion.purge_country(
            s.members, s.baskets, s.basket_lines, s.purchases, s.purchase_lines, s.film_ratings, s.films, country
        ),
    )


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.operators import deletion

    s = _store(spark, root)
    return _publish(
        spark,
        "cascade_delete",
        deletion.cascade_delete(
            s.members, s.baskets, s.basket_lines, s.purchases, s.purchase_lines, s.film_ratings, s.library_files
        ),
    )


# ---------------------------------------------------------------- documents


def issue_share_grants(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    from reelhouse.operators import documents

    s = _store(spark, root)
    return documents.issue_share_grants(s.file_requests, s.library_files, namespace)


def verify_share_grants(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    from reelhouse.operators import documents

    s = _store(spark, root)
    return documents.verify_share_grants(s.file_requests, s.library_files, namespace)


def audit_file_reads(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    from reelhouse.operators import documents

    s = _store(spark, root)
    return documents.audit_file_reads(s.file_requests, s.library_files, namespace)


def list_file_requests(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    from reelhouse.operators import documents

    s = _store(spark, root)
    return documents.list_file_requests(s.file_requests, s.library_files, namespace)


def apply_file_requests(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    from reelhouse.operators import documents

    s = _store(spark, root)
    return _publish(
        spark, "apply_file_requests", documents.apply_file_requests(s.file_requests, s.library_files, namespace)
    )


def replay_file_log(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    """Answer the whole document service log in request order; write the grants and the library it leaves."""
    from reelhouse.operators import documents

    s = _store(spark, root)
    out = Outputs(spark, "replay_file_log")
    return _publish(
        spark, "replay_file_log", documents.replay_file_log(s.file_requests, s.library_files, namespace, out.write), out=out
    )


def export_libraries_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Write every owner's library as tab-separated text and read the folder back."""
    from reelhouse.sources import tsv

    s = _store(spark, root)
    out = Outputs(spark, "export_libraries_tsv")
    tsv.write_libraries(s.library_files, out.table_path("libraries"))
    return tsv.read_libraries(spark, out.table_path("libraries"))


def load_store_tables(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.sources.store import load_store_tables as load

    tune(spark)
    out = Outputs(spark, "load_store_tables")
    return out.write("report", load(spark, root, out.path))


# ---------------------------------------------------------------- streams


def _request_source(spark: SparkSession, root: str):
    from reelhouse.streaming import jobs as S

    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/request_log.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return S.request_stream(spark, f"{root}/request_log.parquet")
    return S.request_stream(spark, root, pattern="request_log.parquet")


def stream_request_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the request log as a stream, stop, restart, and return the typed table."""
    from reelhouse.streaming import jobs as S

    s = _store(spark, root)
    out = Outputs(spark, "stream_request_ingest")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing twice
        S.run_ingest(_request_source(spark, root), s.members, out.table_path("requests"), out.table_path("_checkpoint"))
    return spark.read.parquet(out.table_path("requests"))


def stream_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.streaming import jobs as S

    s = _store(spark, root)
    out = Outputs(spark, "stream_rating_stats")
    for _ in range(2):
        S.run_rating_stats(
            _request_source(spark, root),
            s.members,
            s.films,
            s.film_ratings,
            out.table_path("stats"),
            out.table_path("_checkpoint"),
        )
    return S.rating_stats_result(spark, out.table_path("stats"), s.film_ratings)


def stream_cart_state(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.streaming import jobs as S

    s = _store(spark, root)
    out = Outputs(spark, "stream_cart_state")
    for _ in range(2):
        S.run_cart_state(
            _request_source(spark, root),
            s.members,
            s.baskets,
            s.basket_lines,
            s.films,
            out.table_path("outcomes"),
            out.table_path("_checkpoint"),
        )
    changes = S.stock_changes(spark, out.table_path("outcomes"))
    films = s.films.join(changes, "movie_id", "left").select(
        *[
            F.greatest(F.col("stock") - F.coalesce(F.col("delta"), F.lit(0)), F.lit(-requests.INT_MAX)).cast("int").alias("stock")
            if c == "stock"
            else F.col(c)
            for c in catalog.FILM_COLUMNS
        ]
    )
    out.write("films", films)
    return out.write("basket_lines", S.cart_state_result(spark, out.table_path("outcomes"), s.basket_lines))


def stream_settlements(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.streaming import jobs as S

    s = _store(spark, root)
    out = Outputs(spark, "stream_settlements")
    for _ in range(2):
        S.run_settlements(
            _request_source(spark, root), s.purchases, out.table_path("settled"), out.table_path("_checkpoint")
        )
    changed = S.settlements_result(
        spark, out.table_path("settled"), s.purchases, s.members, s.baskets, s.basket_lines
    )
    return _publish(spark, "stream_settlements", changed, out=out)


# ---------------------------------------------------------------- request-order plans


def apply_movie_admin_requests(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.plans import admin

    s = _store(spark, root)
    out = Outputs(spark, "apply_movie_admin_requests")
    return _publish(
        spark,
        "apply_movie_admin_requests",
        admin.apply_movie_admin_requests(
            s.request_log, s.members, s.films, s.film_cast, s.film_ratings, s.basket_lines, s.purchase_lines, out.write
        ),
        out=out,
    )


def apply_member_admin_requests(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE) -> DataFrame:
    from reelhouse.plans import admin

    s = _store(spark, root)
    out = Outputs(spark, "apply_member_admin_requests")
    return _publish(
        spark,
        "apply_member_admin_requests",
        admin.apply_member_admin_requests(
            s.request_log, s.members, s.baskets, s.basket_lines, s.purchases, s.film_ratings, namespace, out.write
        ),
        out=out,
    )


def daily_store_batch(spark: SparkSession, root: str, namespace: str = LIBRARY_NAMESPACE, day=None) -> DataFrame:
    """Run the request log (or one day of it) through every store job and publish the tables."""
    from reelhouse.plans import daily

    s = _store(spark, root)
    out = Outputs(spark, "daily_store_batch")
    report = daily.daily_store_batch(spark, _store_tables(s), s.request_log, out, namespace, day)
    return out.write("report", report)


def replay_cart_log_with_checkouts(spark: SparkSession, root: str) -> DataFrame:
    from reelhouse.plans import replay

    s = _store(spark, root)
    out = Outputs(spark, "replay_cart_log_with_checkouts")
    return out.write(
        "outcomes",
        replay.replay_cart_log_with_checkouts(
            s.request_log, s.members, s.films, s.baskets, s.basket_lines, s.purchases
        ),
    )


def answer_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """The films that answer every logged search, made from shared lists as they are read."""
    from reelhouse.operators import search_requests

    s = _store(spark, root)
    out = Outputs(spark, "answer_search_requests")
    return search_requests.answer_search_requests(s.request_log, s.films, s.film_cast, s.performers, out.write)
