"""Customers behind the shop events: who comes back, and whom to write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators.profile import score_against_all
from tablecraft.plans.retail import CLEAN_EVENTS_SQL, clean_events, read_raw_events
from tablecraft.session import checkpoint_root


def dated_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events with a user and a date."""
    return clean_events(read_raw_events(spark, tables_dir)).filter("user_id is not null and event_date is not null")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Weekly cohorts by first purchase: users still buying and their revenue in each later week.

    Weeks start on Monday. Purchases are summed per user and week first, so a customer who never stops
    buying has one row a week from there on.
    """
    weekly = purchases.groupBy("user_id", F.trunc("event_date", "week").alias("week")).agg(F.sum("line_amount").alias("revenue"))
    placed = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = placed.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
    users = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))  # all buy in their first week
    return active.withColumn("cohort_users", users).select(
        "cohort_week", "weeks_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"), "revenue")


def cohort_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_retention(dated_purchases(spark, tables_dir))


def customer_scores(purchases: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of each customer, each scored 1 to 5 against all others, with their usual email.

    The email is the most frequent one that isn't blank, the first by code point of equally frequent ones. The customers are
    stored before they are scored, so events are read once.
    """
    by_email = purchases.groupBy("user_id", "email").agg(
        F.max("event_date").alias("last_purchase"), F.count("*").alias("purchases"), F.sum("line_amount").alias("revenue"))
    frequent = F.when(F.col("email") != "", F.struct(-F.col("purchases"), "email"))
    users = by_email.groupBy("user_id").agg(
        F.min_by("email", frequent).alias("email"), F.max("last_purchase").alias("last_purchase"), F.sum("purchases").alias("purchases"),
        F.round(F.sum("revenue"), 2).alias("revenue")).withColumn("last_day", F.unix_date("last_purchase"))
    checkpoint_root(purchases.sparkSession)
    return score_against_all(users.checkpoint(), {
        "last_day": "recency_score", "purchases": "frequency_score", "revenue": "monetary_score"}).drop("last_day")


def customer_scores_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_scores(dated_purchases(spark, tables_dir))


# --- reference SQL (DuckDB) for tests -----------------------------------------

COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week, line_amount
           FROM ({CLEAN_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM p GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_since, any_value(cohort_users), count(DISTINCT user_id),
       count(DISTINCT user_id) / any_value(cohort_users), sum(line_amount)
FROM p JOIN c USING (user_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""

CUSTOMER_SCORES_SQL = f"""
WITH p AS (SELECT * FROM ({CLEAN_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
emails AS (SELECT user_id, email, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, email) AS place
           FROM p WHERE email <> '' GROUP BY user_id, email),
u AS (SELECT user_id, max(event_date) AS last_purchase, count(*) AS purchases, round(sum(line_amount), 2) AS revenue FROM p GROUP BY user_id),
r AS (SELECT *, rank() OVER (ORDER BY last_purchase) - 1 AS staler, rank() OVER (ORDER BY purchases) - 1 AS rarer,
             rank() OVER (ORDER BY revenue) - 1 AS cheaper, count(*) OVER () AS users FROM u)
SELECT user_id, email, last_purchase, purchases, revenue, 1 + 5 * staler // users, 1 + 5 * rarer // users, 1 + 5 * cheaper // users
FROM r LEFT JOIN (FROM emails WHERE place = 1) USING (user_id)
"""
