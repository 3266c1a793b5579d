"""Movie catalogue, loaded row by row: valid rows go into typed tables, the rest into quarantine.

``plans.catalogue.load_catalogue`` loads a table only if all its rows are valid. This
job is for nightly loads where some bad rows are normal and must not stop the good ones.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.quarantine import between, load_valid_rows, max_length, one_of, reference, required, unique
from tablecraft.plans.catalogue import KEYS, PLAN_TYPES, RATING_RANGE, read_raw
from tablecraft.session import job_dir
from tablecraft.sources.tables import create_namespace

_PARENTS = [reference("user_id", "viewers", "user_id"), reference("movie_id", "movies", "movie_id")]
#: In load order: parents come before their children.
RULES = {
    "movies": [required("title"), required("release_year"), max_length("genre", 50)],
    "viewers": [required("name"), required("email"), max_length("name", 50), max_length("email", 100),
                max_length("plan_type", 20), unique("email"), one_of("plan_type", PLAN_TYPES)],
    "watch_history": _PARENTS,
    "movie_ratings": [between("rating", *RATING_RANGE), *_PARENTS],
}


def incoming_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The distinct rows of an extract; a movie without a genre gets 'Unknown' first."""
    rows = read_raw(spark, tables_dir, table)
    return (rows.fillna("Unknown", ["genre"]) if table == "movies" else rows).distinct()


def load_with_quarantine(spark: SparkSession, tables_dir: str, namespace: str | None = None,
                         location: str | None = None) -> DataFrame:
    """Load the four extracts and report each broken rule: table, row_id, column, rule.

    Valid rows are appended to ``<namespace>.<table>``, the others to ``<namespace>.<table>_quarantine``,
    whole and with their broken rules. Together they are the distinct incoming rows. Without a
    namespace, a new one is made for this run under the session's job folder.
    """
    namespace = namespace or f"catalogue_{uuid.uuid4().hex[:12]}"
    location = location or job_dir(spark, "catalogue")
    create_namespace(spark, namespace, location=location)
    loaded, reports = {}, []
    for table, rules in RULES.items():
        loaded[table], quarantined = load_valid_rows(incoming_rows(spark, tables_dir, table), rules, f"{namespace}.{table}",
                                                     f"{location}/{table}", loaded)
        reports.append(quarantined.select(F.lit(table).alias("table"), F.col(KEYS[table]).alias("row_id"), F.inline("broken")).distinct())
    return reduce(DataFrame.unionByName, reports)


# --- reference SQL (DuckDB) for tests -----------------------------------------

BROKEN_RULES_SQL = """
WITH m AS (SELECT DISTINCT movie_id, title, coalesce(genre, 'Unknown') AS genre, release_year FROM movies),
v AS (SELECT DISTINCT * FROM viewers),
shared AS (SELECT email FROM v GROUP BY email HAVING count(*) > 1),
parents AS (
  SELECT 'movies' AS "table", movie_id AS row_id, 'title' AS "column", 'required' AS "rule" FROM m WHERE title IS NULL
  UNION SELECT 'movies', movie_id, 'release_year', 'required' FROM m WHERE release_year IS NULL
  UNION SELECT 'movies', movie_id, 'genre', 'length' FROM m WHERE length(genre) > 50
  UNION SELECT 'viewers', user_id, 'name', 'required' FROM v WHERE name IS NULL
  UNION SELECT 'viewers', user_id, 'email', 'required' FROM v WHERE email IS NULL
  UNION SELECT 'viewers', user_id, 'name', 'length' FROM v WHERE length(name) > 50
  UNION SELECT 'viewers', user_id, 'email', 'length' FROM v WHERE length(email) > 100
  UNION SELECT 'viewers', user_id, 'plan_type', 'length' FROM v WHERE length(plan_type) > 20
  UNION SELECT 'viewers', user_id, 'email', 'unique' FROM v JOIN shared USING (email)
  UNION SELECT 'viewers', user_id, 'plan_type', 'domain' FROM v WHERE plan_type NOT IN ('Basic', 'Standard', 'Premium')),
good_m AS (SELECT movie_id FROM m WHERE title IS NOT NULL AND release_year IS NOT NULL AND length(genre) <= 50),
good_v AS (SELECT user_id FROM v WHERE name IS NOT NULL AND email IS NOT NULL AND length(name) <= 50 AND length(email) <= 100
             AND coalesce(plan_type IN ('Basic', 'Standard', 'Premium'), true) AND email NOT IN (SELECT email FROM shared WHERE email IS NOT NULL)),
children AS (SELECT 'watch_history' AS "table", history_id AS row_id, user_id, movie_id, NULL AS rating FROM watch_history
             UNION SELECT 'movie_ratings', rating_id, user_id, movie_id, rating FROM movie_ratings)
SELECT * FROM parents
UNION SELECT "table", row_id, 'user_id', 'reference' FROM children WHERE user_id NOT IN (SELECT user_id FROM good_v WHERE user_id IS NOT NULL)
UNION SELECT "table", row_id, 'movie_id', 'reference' FROM children WHERE movie_id NOT IN (SELECT movie_id FROM good_m WHERE movie_id IS NOT NULL)
UNION SELECT "table", row_id, 'rating', 'range' FROM children WHERE rating NOT BETWEEN 1 AND 5
"""
