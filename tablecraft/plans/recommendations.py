"""What to watch next: movies with the same audience, and each subscriber's best unseen ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.ordering import top_n_per_group
from tablecraft.operators.pairs import shared_members
from tablecraft.plans.catalogue import read_raw


def watched_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id and movie_id of everyone in the viewing log, once a pair, for movies of the catalogue."""
    log = read_raw(spark, tables_dir, "watch_history").select("user_id", "movie_id").filter("user_id is not null and movie_id is not null")
    return log.distinct().join(read_raw(spark, tables_dir, "movies").select("movie_id").distinct(), "movie_id", "left_semi")


def nearest_audiences(watched: DataFrame, n: int = 10) -> DataFrame:
    """For each movie, the ``n`` others whose audience overlaps most with its own.

    Similarity is the share of viewers of either movie who watched both. Ties go to more
    shared viewers, then to the smaller id.
    """
    viewers = watched.groupBy("movie_id").agg(F.count("*").alias("viewers"))
    pairs = (shared_members(watched, "user_id", "movie_id", nearest=n)
             .join(viewers.toDF("item", "item_viewers"), "item").join(viewers.toDF("other", "other_viewers"), "other"))
    similarity = F.col("shared") / (F.col("item_viewers") + F.col("other_viewers") - F.col("shared"))
    both = pairs.select(F.col("item").alias("movie_id"), F.col("other").alias("other_movie_id"), F.col("shared").alias("shared_viewers"),
                        similarity.alias("similarity"))
    best = top_n_per_group(both, ["movie_id"], [F.desc("similarity"), F.desc("shared_viewers"), F.asc("other_movie_id")], n)
    return best.select("movie_id", "rank", "other_movie_id", "shared_viewers", "similarity")


def movies_watched_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers of this movie also watched: the ten movies nearest to each one by audience."""
    return nearest_audiences(watched_movies(spark, tables_dir))


def recommend(watched: DataFrame, near: DataFrame, viewers: DataFrame, n: int = 10) -> DataFrame:
    """For each viewer, the ``n`` unseen movies with the greatest summed similarity to those they have watched.

    ``because_movie_id`` is the watched movie that is most similar to the recommended one. A watched
    movie is dealt to its viewer together with the movies near it, as one row, and takes part in the same grouping as
    they do, so what was seen drops out without another join. Every candidate has a list of its own, as nearness goes both ways.
    """
    seen = watched.join(viewers.select("user_id").distinct(), "user_id", "left_semi")
    near = near.groupBy("movie_id").agg(F.collect_list(F.struct("other_movie_id", "similarity")).alias("near"))
    found = seen.join(near, "movie_id").repartition("user_id")
    itself = F.struct(F.col("movie_id").alias("other_movie_id"), F.lit(None).cast("double").alias("similarity"))
    candidates = found.select("user_id", F.col("movie_id").alias("because"), F.inline(F.concat("near", F.array(itself)))) \
        .withColumn("seen", F.col("similarity").isNull())
    exact = F.sum(F.col("similarity").cast("decimal(20,18)"))  # the same in any order of the rows
    scored = candidates.groupBy("user_id", F.col("other_movie_id").alias("recommended_movie_id")).agg(
        F.round(exact.cast("double"), 9).alias("score"), F.min_by("because", F.struct(-F.col("similarity"), "because")).alias("because_movie_id"),
        F.max("seen").alias("seen")).filter("not seen")
    best = top_n_per_group(scored, ["user_id"], [F.desc("score"), F.asc("recommended_movie_id")], n)
    return best.select("user_id", "rank", "recommended_movie_id", "score", "because_movie_id")


def viewer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen movies for each subscriber, with the watched movie that led to each."""
    watched = watched_movies(spark, tables_dir)
    return recommend(watched, nearest_audiences(watched), read_raw(spark, tables_dir, "viewers"))


# --- reference SQL (DuckDB) for tests -----------------------------------------

WATCHED_TOGETHER_SQL = """
WITH w AS (SELECT DISTINCT user_id, movie_id FROM watch_history SEMI JOIN movies USING (movie_id) WHERE user_id IS NOT NULL),
sizes AS (SELECT movie_id, count(*) AS viewers FROM w GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers
          FROM w a JOIN w b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
rated AS (SELECT p.*, shared_viewers / (s.viewers + o.viewers - shared_viewers) AS similarity
          FROM pairs p JOIN sizes s ON s.movie_id = p.movie_id JOIN sizes o ON o.movie_id = p.other_movie_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, shared_viewers DESC, other_movie_id) AS rank,
       other_movie_id, shared_viewers, similarity
FROM rated QUALIFY rank <= 10
"""

RECOMMENDATIONS_SQL = f"""
WITH near AS ({WATCHED_TOGETHER_SQL}),
seen AS (SELECT DISTINCT user_id, movie_id FROM watch_history SEMI JOIN movies USING (movie_id) SEMI JOIN viewers USING (user_id)),
scored AS (SELECT s.user_id, n.other_movie_id AS recommended_movie_id, round(sum(n.similarity), 9) AS score,
                  first(s.movie_id ORDER BY n.similarity DESC, s.movie_id) AS because_movie_id
           FROM seen s JOIN near n USING (movie_id)
           WHERE NOT EXISTS (FROM seen t WHERE t.user_id = s.user_id AND t.movie_id = n.other_movie_id) GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, recommended_movie_id) AS rank,
       recommended_movie_id, score, because_movie_id
FROM scored QUALIFY rank <= 10
"""
