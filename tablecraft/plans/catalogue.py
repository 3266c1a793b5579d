"""Movie catalogue: clean four extracts, validate them, and load parents first.

Tables: ``movies`` and ``viewers`` (parents), ``watch_history`` and
``movie_ratings`` (children referring to both). File tables cannot enforce
keys or checks, so every rule is a query (see ``operators.constraints``),
and a batch is appended to its target only when it breaks no rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import constraints as C
from tablecraft.operators.combine import set_membership
from tablecraft.operators.ordering import row_index
from tablecraft.session import job_dir, read_table

SCHEMAS = {
    "movies": "movie_id bigint, title string, genre string, release_year int",
    "viewers": "user_id bigint, name string, email string, plan_type string",
    "watch_history": "history_id bigint, user_id bigint, movie_id bigint, watched_at timestamp",
    "movie_ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating int, rated_at timestamp",
}
KEYS = {"movies": "movie_id", "viewers": "user_id", "watch_history": "history_id",
        "movie_ratings": "rating_id"}
PLAN_TYPES = ["Basic", "Standard", "Premium"]
# Declared text limits, in characters: (table, column, limit).
LENGTH_LIMITS = [("movies", "genre", 50), ("viewers", "name", 50), ("viewers", "email", 100),
                 ("viewers", "plan_type", 20)]
RATING_RANGE = (1, 5)


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name, SCHEMAS[name])


def read_distinct(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw rows with exact repeats removed."""
    return read_raw(spark, tables_dir, name).dropDuplicates()


def clean_movies(movies: DataFrame) -> DataFrame:
    """Distinct movies with a title and year; a missing genre becomes 'Unknown'."""
    return (movies.dropDuplicates()
            .filter(F.col("title").isNotNull() & F.col("release_year").isNotNull())
            .withColumn("genre", F.coalesce(F.col("genre"), F.lit("Unknown"))))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- rule queries --------------------------------------------------------------

def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, key values that are NULL or on two or more raw rows, with copies."""
    return _union_all([
        C.duplicate_keys(read_raw(spark, tables_dir, t).select(k), k)
        .select(F.lit(t).alias("table"), "key_value", "copies")
        for t, k in KEYS.items()])


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies without a title; viewers without a name or an email."""
    movies = read_distinct(spark, tables_dir, "movies")
    viewers = read_distinct(spark, tables_dir, "viewers")
    return _union_all([
        C.null_values(movies, ["title"], "movie_id").select(F.lit("movies").alias("table"), "column", "row_key"),
        C.null_values(viewers, ["name", "email"], "user_id").select(F.lit("viewers").alias("table"), "column",
                                                                    "row_key"),
    ])


def email_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer rows whose exact non-NULL email is held by two or more distinct rows."""
    viewers = read_distinct(spark, tables_dir, "viewers")
    return C.shared_values(viewers, "email").select("user_id", "email", "holders")


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch and rating rows whose viewer or movie reference has no parent row."""
    viewer_keys = read_raw(spark, tables_dir, "viewers").select("user_id")
    movie_keys = read_raw(spark, tables_dir, "movies").select("movie_id")
    parts = []
    for table in ("watch_history", "movie_ratings"):
        child = read_distinct(spark, tables_dir, table)
        for col, parents in (("user_id", viewer_keys), ("movie_id", movie_keys)):
            parts.append(C.orphans(child, col, parents).select(
                F.lit(table).alias("table"), F.col(KEYS[table]).alias("row_id"),
                F.lit(col).alias("column"), F.col(col).alias("value")))
    return _union_all(parts)


def plan_domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer rows whose plan type is not exactly one of the three plans (NULL passes)."""
    viewers = read_distinct(spark, tables_dir, "viewers")
    return C.outside_domain(viewers, "plan_type", PLAN_TYPES).select("user_id", "plan_type")


def rating_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows outside 1 to 5 (NULL passes)."""
    ratings = read_distinct(spark, tables_dir, "movie_ratings")
    return C.outside_range(ratings, "rating", *RATING_RANGE).select("rating_id", "rating")


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their declared character limits."""
    parts = []
    for table, col, limit in LENGTH_LIMITS:
        df = read_distinct(spark, tables_dir, table)
        parts.append(C.too_long(df, col, limit).select(
            F.lit(table).alias("table"), F.lit(col).alias("column"),
            F.col(KEYS[table]).alias("row_key"), "length"))
    return _union_all(parts)


# --- loading -------------------------------------------------------------------

def watch_rows_with_defaults(spark: SparkSession, tables_dir: str,
                             run_ts: str = "2024-06-01 00:00:00") -> DataFrame:
    """Watch rows supplied without ``watched_at`` take the load time as its default."""
    rows = read_distinct(spark, tables_dir, "watch_history").drop("watched_at")
    return C.apply_defaults(rows, {"watched_at": F.lit(run_ts).cast("timestamp")}) \
        .select("history_id", "user_id", "movie_id", "watched_at")


def assign_serial(df: DataFrame, order_by: list[Column], existing_max: int = 0,
                  name: str = "new_id") -> DataFrame:
    """New increasing integer keys after ``existing_max``, with no gaps, in order."""
    return row_index(df, order_by, name, start=existing_max + 1)


def movie_serials(spark: SparkSession, tables_dir: str, existing_max: int = 0) -> DataFrame:
    movies = read_distinct(spark, tables_dir, "movies").select("movie_id")
    return assign_serial(movies, [F.col("movie_id").asc()], existing_max)


def flag_violations(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a boolean ``violates`` to each cleaned table: true when any rule fails.

    Uniqueness and references are grouped counts and semi-joins, so the
    cost is a few shuffles on the key columns whatever the key skew.
    """
    movies, viewers = tables["movies"], tables["viewers"]

    def dup_flag(df: DataFrame, key: str, flag: str) -> DataFrame:
        counts = (df.filter(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= 2)
                  .select(key, F.lit(True).alias(flag)))
        return df.join(counts, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

    def ref_flag(df: DataFrame, col: str, parents: DataFrame, pkey: str, flag: str) -> DataFrame:
        pk = parents.select(F.col(pkey).alias("__pk")).distinct().withColumn("__hit", F.lit(True))
        j = df.join(pk, df[col] == pk["__pk"], "left")
        return j.withColumn(flag, F.col(col).isNotNull() & F.col("__hit").isNull()).drop("__pk", "__hit")

    def too_long(col: str, limit: int) -> Column:
        return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))

    m = dup_flag(movies, "movie_id", "__dup")
    m = m.withColumn("violates", F.col("movie_id").isNull() | F.col("__dup") | too_long("genre", 50))

    v = dup_flag(viewers, "user_id", "__dup")
    v = dup_flag(v, "email", "__dup_email")
    v = v.withColumn("violates", F.col("user_id").isNull() | F.col("__dup") | F.col("__dup_email")
                     | F.col("name").isNull() | too_long("name", 50)
                     | F.col("email").isNull() | too_long("email", 100)
                     | F.coalesce(~F.col("plan_type").isin(PLAN_TYPES), F.lit(False))
                     | too_long("plan_type", 20))
    out = {"movies": m.drop("__dup"), "viewers": v.drop("__dup", "__dup_email")}
    for table in ("watch_history", "movie_ratings"):
        key = KEYS[table]
        c = dup_flag(tables[table], key, "__dup")
        c = ref_flag(c, "user_id", viewers, "user_id", "__no_user")
        c = ref_flag(c, "movie_id", movies, "movie_id", "__no_movie")
        bad = F.col(key).isNull() | F.col("__dup") | F.col("__no_user") | F.col("__no_movie")
        if table == "movie_ratings":
            bad = bad | F.coalesce(~F.col("rating").between(*RATING_RANGE), F.lit(False))
        out[table] = c.withColumn("violates", bad).drop("__dup", "__no_user", "__no_movie")
    return out


def load_catalogue(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean, validate and load the four tables; parents load before children.

    Creates the typed target tables, appends each cleaned batch only when
    it has no violating row, and writes rejected rows beside the targets.
    Returns one report row per table.
    """
    target_dir = target_dir or job_dir(spark, "catalogue")
    raw = {t: read_raw(spark, tables_dir, t) for t in SCHEMAS}
    cleaned = {"movies": clean_movies(raw["movies"]),
               "viewers": raw["viewers"].dropDuplicates(),
               "watch_history": raw["watch_history"].dropDuplicates(),
               "movie_ratings": raw["movie_ratings"].dropDuplicates()}
    flagged = flag_violations(cleaned)
    reports = []
    for table in ("movies", "viewers", "watch_history", "movie_ratings"):
        cols = raw[table].columns
        spark.createDataFrame([], SCHEMAS[table]).write.mode("overwrite").parquet(f"{target_dir}/{table}")
        # Used for the counts and then for the write: kept across both actions.
        batch = flagged[table].persist()
        try:
            stats = (batch.agg(F.count(F.lit(1)).alias("rows_clean"),
                               F.count_if(F.col("violates")).alias("violating_rows")).first())
            rows_read = raw[table].count()
            loaded = stats["violating_rows"] == 0
            if loaded:
                batch.select(*cols).write.mode("append").parquet(f"{target_dir}/{table}")
            else:
                batch.filter("violates").select(*cols).write.mode("overwrite") \
                    .parquet(f"{target_dir}/rejected/{table}")
        finally:
            batch.unpersist()
        reports.append((table, rows_read, stats["rows_clean"], stats["violating_rows"], loaded))
    return spark.createDataFrame(
        reports, "table string, rows_read bigint, rows_clean bigint, violating_rows bigint, loaded boolean")


def replace_movies(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Revalidate the child tables against cleaned movies, then replace movies if none is orphaned."""
    target_dir = target_dir or job_dir(spark, "catalogue-movies")
    movies = clean_movies(read_raw(spark, tables_dir, "movies"))
    keys = movies.select("movie_id")
    parts = []
    for table in ("watch_history", "movie_ratings"):
        child = read_distinct(spark, tables_dir, table)
        referencing = child.filter(F.col("movie_id").isNotNull()).select("movie_id")
        orphan_flag = referencing.join(keys.distinct().withColumn("__hit", F.lit(True)), "movie_id", "left")
        parts.append(orphan_flag.agg(F.count(F.lit(1)).alias("referencing_rows"),
                                     F.count_if(F.col("__hit").isNull()).alias("orphaned_rows"))
                     .select(F.lit(table).alias("table"), "referencing_rows", "orphaned_rows"))
    report = _union_all(parts).withColumn("replaced", F.col("orphaned_rows") == 0)
    rows = report.collect()  # two rows, one per child table
    if all(r["replaced"] for r in rows):
        movies.write.mode("overwrite").parquet(f"{target_dir}/movies")
    return spark.createDataFrame(rows, report.schema)


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating count and mean rating per cleaned movie (every cleaned movie appears)."""
    movies = clean_movies(read_raw(spark, tables_dir, "movies")).select("movie_id").distinct()
    ratings = (read_distinct(spark, tables_dir, "movie_ratings")
               .filter(F.col("rating").between(*RATING_RANGE)))
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                                F.avg("rating").alias("avg_rating"))
    return (movies.join(per_movie, "movie_id", "left")
            .select("movie_id", F.coalesce(F.col("ratings"), F.lit(0)).cast("long").alias("ratings"),
                    "avg_rating"))


def movie_watch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watches and distinct viewers per cleaned movie (every cleaned movie appears).

    Distinct watch rows are counted per movie with a (movie, viewer) partial
    aggregate first, so the most-watched movies move one row per viewer, not
    per watch; the result is joined to the cleaned movies.
    """
    movies = clean_movies(read_raw(spark, tables_dir, "movies")).select("movie_id", "title").distinct()
    watches = read_distinct(spark, tables_dir, "watch_history").filter(F.col("movie_id").isNotNull())
    per_viewer = watches.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_movie = per_viewer.groupBy("movie_id").agg(F.sum("n").alias("watches"),
                                                 F.count("user_id").alias("viewers"))
    return (movies.join(per_movie, "movie_id", "left")
            .select("movie_id", "title", F.coalesce(F.col("watches"), F.lit(0)).cast("long").alias("watches"),
                    F.coalesce(F.col("viewers"), F.lit(0)).cast("long").alias("viewers")))


def watch_rate_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched and rated (viewer, movie) pairs with membership flags."""
    pairs = []
    for table in ("watch_history", "movie_ratings"):
        df = read_raw(spark, tables_dir, table).select("user_id", "movie_id")
        pairs.append(df.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()))
    return set_membership(pairs[0], pairs[1], ["user_id", "movie_id"], "in_watched", "in_rated")


def viewers_by_id(spark: SparkSession, tables_dir: str,
                  ids: list[int] | None = None) -> DataFrame:
    """Distinct viewer rows whose id is in the list (default: ids 1 to 10)."""
    ids = ids if ids is not None else list(range(1, 11))
    viewers = read_raw(spark, tables_dir, "viewers")
    return viewers.filter(F.col("user_id").isin(sorted(set(ids)))).dropDuplicates()


def viewer_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A display label from a template, and the contact fields packed and unpacked."""
    from tablecraft.functions.text import fill_template
    viewers = read_distinct(spark, tables_dir, "viewers")
    packed = viewers.select("user_id",
                            fill_template("{} <{}> [{}]", "name", "email", "plan_type").alias("label"),
                            F.struct("name", "email").alias("contact"))
    return packed.select("user_id", "label", "contact",
                         F.col("contact.name").alias("contact_name"),
                         F.col("contact.email").alias("contact_email"))


# --- reference SQL (DuckDB) for tests -----------------------------------------

PRIMARY_KEY_SQL = """
SELECT 'movies' AS "table", movie_id AS key_value, count(*) AS copies FROM movies GROUP BY movie_id
  HAVING count(*) >= 2 OR movie_id IS NULL
UNION ALL SELECT 'viewers', user_id, count(*) FROM viewers GROUP BY user_id
  HAVING count(*) >= 2 OR user_id IS NULL
UNION ALL SELECT 'watch_history', history_id, count(*) FROM watch_history GROUP BY history_id
  HAVING count(*) >= 2 OR history_id IS NULL
UNION ALL SELECT 'movie_ratings', rating_id, count(*) FROM movie_ratings GROUP BY rating_id
  HAVING count(*) >= 2 OR rating_id IS NULL
"""

NOT_NULL_SQL = """
SELECT 'movies' AS "table", 'title' AS "column", movie_id AS row_key
FROM (SELECT DISTINCT * FROM movies) WHERE title IS NULL
UNION ALL SELECT 'viewers', 'name', user_id FROM (SELECT DISTINCT * FROM viewers) WHERE name IS NULL
UNION ALL SELECT 'viewers', 'email', user_id FROM (SELECT DISTINCT * FROM viewers) WHERE email IS NULL
"""

EMAIL_UNIQUE_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewers WHERE email IS NOT NULL),
     c AS (SELECT email, count(*) AS holders FROM v GROUP BY email HAVING count(*) >= 2)
SELECT v.user_id, v.email, c.holders FROM v JOIN c USING (email)
"""

FOREIGN_KEY_SQL = """
WITH w AS (SELECT DISTINCT * FROM watch_history), r AS (SELECT DISTINCT * FROM movie_ratings)
SELECT 'watch_history' AS "table", history_id AS row_id, 'user_id' AS "column", user_id AS value FROM w
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL)
UNION ALL SELECT 'watch_history', history_id, 'movie_id', movie_id FROM w
  WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
UNION ALL SELECT 'movie_ratings', rating_id, 'user_id', user_id FROM r
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL)
UNION ALL SELECT 'movie_ratings', rating_id, 'movie_id', movie_id FROM r
  WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
"""

PLAN_DOMAIN_SQL = """
SELECT user_id, plan_type FROM (SELECT DISTINCT * FROM viewers)
WHERE plan_type IS NOT NULL AND plan_type NOT IN ('Basic', 'Standard', 'Premium')
"""

RATING_RANGE_SQL = """
SELECT rating_id, rating FROM (SELECT DISTINCT * FROM movie_ratings)
WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
"""

LENGTH_SQL = """
SELECT 'movies' AS "table", 'genre' AS "column", movie_id AS row_key, length(genre) AS length
FROM (SELECT DISTINCT * FROM movies) WHERE length(genre) > 50
UNION ALL SELECT 'viewers', 'name', user_id, length(name) FROM (SELECT DISTINCT * FROM viewers)
  WHERE length(name) > 50
UNION ALL SELECT 'viewers', 'email', user_id, length(email) FROM (SELECT DISTINCT * FROM viewers)
  WHERE length(email) > 100
UNION ALL SELECT 'viewers', 'plan_type', user_id, length(plan_type) FROM (SELECT DISTINCT * FROM viewers)
  WHERE length(plan_type) > 20
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT history_id, user_id, movie_id, TIMESTAMP '2024-06-01 00:00:00' AS watched_at
FROM watch_history
"""

DISTINCT_WATCH_SQL = """
SELECT DISTINCT history_id, user_id, movie_id, watched_at FROM watch_history
"""

ASSIGN_SERIAL_SQL = """
SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS new_id FROM (SELECT DISTINCT * FROM movies)
"""

CLEAN_MOVIES_SQL = """
SELECT DISTINCT movie_id, title, coalesce(genre, 'Unknown') AS genre, release_year FROM movies
WHERE title IS NOT NULL AND release_year IS NOT NULL
"""

REPLACE_MOVIES_SQL = f"""
WITH m AS ({CLEAN_MOVIES_SQL})
SELECT 'watch_history' AS "table", count(*) AS referencing_rows,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM m)) AS orphaned_rows,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM m)) = 0 AS replaced
FROM (SELECT DISTINCT * FROM watch_history) WHERE movie_id IS NOT NULL
UNION ALL
SELECT 'movie_ratings', count(*), count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM m)),
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM m)) = 0
FROM (SELECT DISTINCT * FROM movie_ratings) WHERE movie_id IS NOT NULL
"""

RATING_SUMMARY_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id FROM ({CLEAN_MOVIES_SQL})),
     r AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS avg_rating
           FROM (SELECT DISTINCT * FROM movie_ratings) WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id)
SELECT m.movie_id, coalesce(r.ratings, 0) AS ratings, r.avg_rating FROM m LEFT JOIN r USING (movie_id)
"""

WATCH_RATE_SQL = """
WITH w AS (SELECT DISTINCT user_id, movie_id FROM watch_history WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
     r AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT coalesce(w.user_id, r.user_id) AS user_id, coalesce(w.movie_id, r.movie_id) AS movie_id,
       w.user_id IS NOT NULL AS in_watched, r.user_id IS NOT NULL AS in_rated
FROM w FULL OUTER JOIN r ON w.user_id = r.user_id AND w.movie_id = r.movie_id
"""

VIEWER_LOOKUP_SQL = """
SELECT DISTINCT * FROM viewers WHERE user_id IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
"""

VIEWER_LABEL_SQL = """
SELECT user_id, name || ' <' || email || '> [' || plan_type || ']' AS label,
       struct_pack(name := name, email := email) AS contact, name AS contact_name, email AS contact_email
FROM (SELECT DISTINCT * FROM viewers)
"""

MOVIE_WATCH_COUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id, title FROM ({CLEAN_MOVIES_SQL})),
     w AS (SELECT movie_id, count(*) AS watches, count(DISTINCT user_id) AS viewers
           FROM (SELECT DISTINCT * FROM watch_history) WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT m.movie_id, m.title, coalesce(w.watches, 0) AS watches, coalesce(w.viewers, 0) AS viewers
FROM m LEFT JOIN w USING (movie_id)
"""
