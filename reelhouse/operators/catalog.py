"""Catalogue reads: availability, lookups, searches, relational division and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import text as T

FILM_COLUMNS = [
    "movie_id",
    "title",
    "description",
    "year",
    "genre",
    "price",
    "rating",
    "stock",
    "votes",
    "available",
]


def available_movies(films: DataFrame) -> DataFrame:
    """The catalogue without withdrawn films (a NULL flag counts as withdrawn)."""
    return films.filter(F.col("available")).select(*FILM_COLUMNS)


def movies_by_id(probes: DataFrame, films: DataFrame) -> DataFrame:
    """For each distinct non-NULL ``movie_id`` in ``probes``: title and price when the
    film exists and is available, and a FOUND / NOT_FOUND status."""
    ids = probes.select("movie_id").filter(F.col("movie_id").isNotNull()).distinct()
    shown = available_movies(films).select(
        "movie_id", "title", "price", F.lit(True).alias("found")
    )
    return ids.join(shown, "movie_id", "left").select(
        "movie_id",
        "title",
        "price",
        F.when(F.col("found"), "FOUND").otherwise("NOT_FOUND").alias("status"),
    )


def search_title(films: DataFrame, text: str) -> DataFrame:
    """Available films whose title contains ``text``, ignoring case (``%``/``_`` are wildcards)."""
    return available_movies(films).filter(T.icontains(F.col("title"), F.lit(text))).select(
        "movie_id", "title"
    )


def search_year(films: DataFrame, year: int) -> DataFrame:
    """Available films of one release year; NULL years never match."""
    return available_movies(films).filter(F.col("year") == F.lit(int(year))).select(
        "movie_id", "title", "year"
    )


def search_genre(films: DataFrame, text: str) -> DataFrame:
    """Available films whose genre contains ``text``, ignoring case; NULL genres never match."""
    return available_movies(films).filter(T.icontains(F.col("genre"), F.lit(text))).select(
        "movie_id", "genre"
    )


def movies_by_actor(
    films: DataFrame, film_cast: DataFrame, performers: DataFrame, text: str
) -> DataFrame:
    """Available films with a cast member whose name contains ``text``, one row per
    distinct (film, actor) pair: a film with two matching actors appears twice."""
    matching = performers.filter(T.icontains(F.col("name"), F.lit(text))).select(
        "actor_id", "name"
    )
    shown = available_movies(films).select("movie_id")
    return (
        film_cast.select("actor_id", "movie_id")
        .join(matching, "actor_id")
        .join(shown, "movie_id", "left_semi")
        .dropDuplicates(["movie_id", "actor_id"])
        .select("movie_id", "actor_id", "name")
    )


def split_names(text: str) -> list[str]:
    """A comma list of names: entries stripped of outer white space, blanks dropped."""
    return [part.strip() for part in (text or "").split(",") if part.strip()]


def films_with_all_names(
    entries: DataFrame, films: DataFrame, film_cast: DataFrame, performers: DataFrame
) -> DataFrame:
    """Relational division, for many name lists at once.

    ``entries`` holds (key, entry) pairs, one per list entry. The result has one
    (key, movie_id) row per available film whose cast holds, for every entry of
    the key's list, a performer whose stored name equals the entry exactly. A
    list with a repeated entry, or an empty one, gives no rows.
    """
    per_key = entries.groupBy("key").agg(
        F.count("*").alias("n_entries"), F.countDistinct("entry").alias("n_distinct")
    )
    valid = per_key.filter(
        (F.col("n_entries") == F.col("n_distinct")) & (F.col("n_entries") > 0)
    ).select("key", "n_entries")
    named = performers.select("actor_id", F.col("name").alias("entry")).join(
        entries.select("key", "entry").distinct(), "entry"
    )
    hits = (
        film_cast.select("actor_id", "movie_id")
        .join(named, "actor_id")
        .select("key", "movie_id", "entry")
        .distinct()
        .groupBy("key", "movie_id")
        .agg(F.count("*").alias("n_found"))
    )
    return (
        hits.join(valid, "key")
        .filter(F.col("n_found") == F.col("n_entries"))
        .join(available_movies(films).select("movie_id"), "movie_id", "left_semi")
        .select("key", "movie_id")
    )


def movies_with_all_actors(
    films: DataFrame, film_cast: DataFrame, performers: DataFrame, names_text: str
) -> DataFrame:
    """Available films whose cast includes every name of a comma list (exact names)."""
    spark = films.sparkSession
    names = split_names(names_text)
    entries = spark.createDataFrame([(0, n) for n in names], "key int, entry string")
    return films_with_all_names(entries, films, film_cast, performers).select("movie_id")


def ranking_order() -> list[Column]:
    """Votes, then rating, both descending with NULLs first, then movie id."""
    return [
        F.col("votes").desc_nulls_first(),
        F.col("rating").desc_nulls_first(),
        F.col("movie_id").asc(),
    ]


def top_n(candidates: DataFrame, n: int) -> DataFrame:
    """The first ``n`` candidates in ranking order with their 1-based position.

    ``n`` must be above 0, otherwise the request is rejected and gives no rows.
    The limit runs as a per-partition top-k followed by one small merge.
    """
    if n is None or int(n) <= 0:
        return candidates.limit(0).select(F.lit(1).alias("pos"), *candidates.columns)
    top = candidates.orderBy(*ranking_order()).limit(int(n))
    return top.select(
        F.row_number().over(Window.orderBy(*ranking_order())).cast("int").alias("pos"),
        *candidates.columns,
    )


def rank_all(candidates: DataFrame) -> DataFrame:
    """All candidates in ranking order with their 1-based position.

    Films with more votes are counted per number of votes first, so only films
    that tie on votes have to be sorted together.
    """
    per_votes = candidates.groupBy("votes").agg(F.count("*").alias("films"))
    ahead = per_votes.select(
        F.col("votes").alias("of_votes"),
        (F.sum("films").over(Window.orderBy(F.col("votes").desc_nulls_first())) - F.col("films")).alias("ahead"),
    )
    within = F.row_number().over(Window.partitionBy("votes").orderBy(*ranking_order()))
    return (
        candidates.withColumn("within", within)
        .join(ahead, F.col("votes").eqNullSafe(F.col("of_votes")))
        .select((F.col("ahead") + F.col("within")).cast("int").alias("pos"), *candidates.columns)
    )


def search_movies(
    films: DataFrame,
    film_cast: DataFrame,
    performers: DataFrame,
    title: str | None = None,
    year: int | None = None,
    genre: str | None = None,
    actor: str | None = None,
    n: int | None = None,
) -> DataFrame:
    """Available films that meet every given filter, in ranking order.

    Filters left at None don't apply. A film appears once for each cast member
    whose name contains ``actor``. ``n`` keeps the first results; one below 1 is
    refused with a ValueError.
    """
    if n is not None and int(n) < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    found = available_movies(films)
    if title is not None:
        found = found.filter(T.icontains(F.col("title"), F.lit(title)))
    if year is not None:
        found = found.filter(F.col("year") == F.lit(int(year)))
    if genre is not None:
        found = found.filter(T.icontains(F.col("genre"), F.lit(genre)))
    if actor is not None:
        found = found.join(movies_by_actor(films, film_cast, performers, actor).select("movie_id"), "movie_id")
    found = found.select("movie_id", "title", "year", "genre", "price", "rating", "votes")
    return rank_all(found) if n is None else top_n(found, n)


def top_movies(films: DataFrame, n: int) -> DataFrame:
    """The first ``n`` available films by votes and rating."""
    ranked = top_n(available_movies(films).select("movie_id", "votes", "rating"), n)
    return ranked.select("pos", "movie_id", "votes", "rating")


def top_movies_with_all_actors(
    films: DataFrame, film_cast: DataFrame, performers: DataFrame, names_text: str, n: int
) -> DataFrame:
    """The first ``n`` films, by votes and rating, that feature every listed name."""
    hits = movies_with_all_actors(films, film_cast, performers, names_text)
    candidates = available_movies(films).select("movie_id", "votes", "rating").join(
        hits, "movie_id", "left_semi"
    )
    return top_n(candidates, n).select("pos", "movie_id")


def most_cast_performers(film_cast: DataFrame, performers: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` performers with the most distinct films (ties to the smaller id)."""
    counts = (
        film_cast.select("actor_id", "movie_id")
        .distinct()
        .groupBy("actor_id")
        .agg(F.count("*").alias("films"))
    )
    return (
        counts.join(performers.select("actor_id", "name"), "actor_id")
        .orderBy(F.col("films").desc(), F.col("actor_id").asc())
        .limit(k)
    )


# Expected-result SQL (DuckDB dialect, tables registered under their names) stating
# what the catalogue queries return with their default parameters.

AVAILABLE_MOVIES_SQL = """
SELECT movie_id, title, description, year, genre, price, rating, stock, votes, available
FROM films WHERE available
"""

MOVIES_BY_ID_SQL = """
WITH ids AS (SELECT DISTINCT movie_id FROM request_log WHERE movie_id IS NOT NULL)
SELECT i.movie_id, f.title, f.price,
       CASE WHEN f.movie_id IS NULL THEN 'NOT_FOUND' ELSE 'FOUND' END AS status
FROM ids i LEFT JOIN (SELECT * FROM films WHERE available) f ON f.movie_id = i.movie_id
"""

SEARCH_TITLE_LO_SQL = """
SELECT movie_id, title FROM films
WHERE available AND lower(title) LIKE lower('%lo_%')
"""

SEARCH_YEAR_1999_SQL = """
SELECT movie_id, title, year FROM films WHERE available AND year = 1999
"""

SEARCH_GENRE_DRA_SQL = """
SELECT movie_id, genre FROM films
WHERE available AND lower(genre) LIKE lower('%dra%')
"""

MOVIES_BY_ACTOR_REN_SQL = """
SELECT DISTINCT c.movie_id, c.actor_id, p.name
FROM film_cast c
JOIN performers p ON p.actor_id = c.actor_id
JOIN films f ON f.movie_id = c.movie_id
WHERE f.available AND lower(p.name) LIKE lower('%ren%')
"""

_TOP_TWO_NAMES_SQL = """
WITH counts AS (
  SELECT actor_id, count(DISTINCT movie_id) AS n FROM film_cast GROUP BY actor_id
), top2 AS (
  SELECT trim(p.name, ' \t\n\r') AS name
  FROM counts c JOIN performers p ON p.actor_id = c.actor_id
  ORDER BY c.n DESC, c.actor_id ASC LIMIT 2
), wanted AS (SELECT DISTINCT name FROM top2 WHERE name <> ''),
ok AS (SELECT (SELECT count(*) FROM top2 WHERE name <> '') = (SELECT count(*) FROM wanted)
              AND (SELECT count(*) FROM wanted) > 0 AS valid),
hits AS (
  SELECT c.movie_id
  FROM film_cast c JOIN performers p ON p.actor_id = c.actor_id
  JOIN wanted w ON w.name = p.name
  GROUP BY c.movie_id
  HAVING count(DISTINCT p.name) = (SELECT count(*) FROM wanted)
)
"""

MOVIES_WITH_ALL_ACTORS_SQL = _TOP_TWO_NAMES_SQL + """
SELECT f.movie_id FROM films f JOIN hits h ON h.movie_id = f.movie_id
WHERE f.available AND (SELECT valid FROM ok)
"""

SEARCH_MOVIES_E_1999_A_E_20_SQL = """
WITH hits AS (
  SELECT DISTINCT c.movie_id, c.actor_id FROM film_cast c JOIN performers p ON p.actor_id = c.actor_id
  WHERE lower(p.name) LIKE '%e%'
)
SELECT CAST(row_number() OVER (ORDER BY f.votes DESC NULLS FIRST, f.rating DESC NULLS FIRST, f.movie_id) AS INTEGER) AS pos,
       f.movie_id, f.title, f.year, f.genre, f.price, f.rating, f.votes
FROM films f JOIN hits h ON h.movie_id = f.movie_id
WHERE f.available AND f.year = 1999 AND lower(f.title) LIKE '%e%' AND lower(f.genre) LIKE '%a%'
ORDER BY pos LIMIT 20
"""

TOP_MOVIES_10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY votes DESC NULLS FIRST, rating DESC NULLS FIRST, movie_id) AS INTEGER) AS pos,
       movie_id, votes, rating
FROM films WHERE available
ORDER BY votes DESC NULLS FIRST, rating DESC NULLS FIRST, movie_id
LIMIT 10
"""

TOP_MOVIES_WITH_ALL_ACTORS_5_SQL = _TOP_TWO_NAMES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY f.votes DESC NULLS FIRST, f.rating DESC NULLS FIRST, f.movie_id) AS INTEGER) AS pos,
       f.movie_id
FROM films f JOIN hits h ON h.movie_id = f.movie_id
WHERE f.available AND (SELECT valid FROM ok)
ORDER BY f.votes DESC NULLS FIRST, f.rating DESC NULLS FIRST, f.movie_id
LIMIT 5
"""
