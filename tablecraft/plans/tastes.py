"""Viewer tastes: what each subscriber watches and rates, for recommendations and mailings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.arrays import set_difference, set_intersection
from tablecraft.plans.catalogue import RATING_RANGE, read_distinct, read_raw


def viewer_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, movie_id, watches and rated for each pair in the viewing log or among valid ratings.

    Both logs are counted per pair before anything is joined, so a movie that everybody
    watches, or a viewer who never stops, has one row a pair from here on.
    """
    watched = read_distinct(spark, tables_dir, "watch_history").select("user_id", "movie_id", F.lit(1).alias("watches"), F.lit(False).alias("rated"))
    rated = read_distinct(spark, tables_dir, "movie_ratings").filter(F.col("rating").between(*RATING_RANGE)).select(
        "user_id", "movie_id", F.lit(0).alias("watches"), F.lit(True).alias("rated"))
    return watched.unionByName(rated).filter("user_id is not null and movie_id is not null").groupBy("user_id", "movie_id").agg(
        F.sum("watches").alias("watches"), F.max("rated").alias("rated"))


def viewer_taste_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subscriber: watches per genre, the favourite genre, and movies watched, rated or both.

    Only movies of the catalogue count; one without a genre counts as 'Unknown'. Of equally
    frequent genres the first by code point is the favourite. Subscribers who never watched or rated
    have an empty map, empty lists and no favourite.
    """
    movies = read_raw(spark, tables_dir, "movies").groupBy("movie_id").agg(F.coalesce(F.min("genre"), F.lit("Unknown")).alias("genre"))
    by_genre = viewer_movie_counts(spark, tables_dir).join(movies, "movie_id").groupBy("user_id", "genre").agg(
        F.sum("watches").alias("watches"), F.collect_list(F.when(F.col("watches") > 0, F.col("movie_id"))).alias("watched"),
        F.collect_list(F.when(F.col("rated"), F.col("movie_id"))).alias("rated"))
    seen = F.col("watches") > 0
    tastes = by_genre.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.when(seen, F.struct("genre", "watches")))).alias("genre_watches"),
        F.min_by("genre", F.when(seen, F.struct(-F.col("watches"), "genre"))).alias("top_genre"),
        F.flatten(F.collect_list("watched")).alias("watched"), F.flatten(F.collect_list("rated")).alias("rated"))
    nothing = F.array().cast("array<bigint>")
    watched, rated = F.coalesce("watched", nothing), F.coalesce("rated", nothing)
    return read_raw(spark, tables_dir, "viewers").select("user_id").distinct().join(tastes, "user_id", "left").select(
        "user_id", F.coalesce("genre_watches", F.create_map().cast("map<string,bigint>")).alias("genre_watches"), "top_genre",
        set_difference(watched, rated).alias("watched_unrated"), set_difference(rated, watched).alias("rated_unwatched"),
        set_intersection(watched, rated).alias("watched_and_rated"))


# --- reference SQL (DuckDB) for tests -----------------------------------------

TASTE_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT movie_id, coalesce(genre, 'Unknown') AS genre FROM movies),
w AS (SELECT user_id, movie_id, genre FROM (SELECT DISTINCT * FROM watch_history) JOIN m USING (movie_id)),
r AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings SEMI JOIN m USING (movie_id) WHERE rating BETWEEN 1 AND 5),
g AS (SELECT user_id, genre, count(*) AS n FROM w GROUP BY ALL),
maps AS (SELECT user_id, map(list(genre), list(n)) AS genre_watches, first(genre ORDER BY n DESC, genre) AS top_genre FROM g GROUP BY user_id),
pairs AS (SELECT user_id, movie_id, bool_or(watched) AS watched, bool_or(rated) AS rated FROM (
  SELECT user_id, movie_id, true AS watched, false AS rated FROM w UNION ALL SELECT user_id, movie_id, false, true FROM r) GROUP BY ALL),
lists AS (SELECT user_id, list(movie_id ORDER BY movie_id) FILTER (WHERE NOT rated) AS watched_unrated,
  list(movie_id ORDER BY movie_id) FILTER (WHERE NOT watched) AS rated_unwatched,
  list(movie_id ORDER BY movie_id) FILTER (WHERE watched AND rated) AS watched_and_rated FROM pairs GROUP BY user_id)
SELECT user_id, coalesce(genre_watches, map([]::VARCHAR[], []::BIGINT[])) AS genre_watches, top_genre,
  coalesce(watched_unrated, []) AS watched_unrated, coalesce(rated_unwatched, []) AS rated_unwatched, coalesce(watched_and_rated, []) AS watched_and_rated
FROM (SELECT DISTINCT user_id FROM viewers) LEFT JOIN maps USING (user_id) LEFT JOIN lists USING (user_id)
"""
