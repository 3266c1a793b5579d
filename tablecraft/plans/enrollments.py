"""Course enrollments: exploratory profiling, filtering, sorting and positions.

The sheet has one row per enrollment with a unique ``enrollment_id``; every
other column may be NULL. Jobs here profile it in single aggregation passes,
sort it with a distributed sort, and number rows with the scalable
``row_index`` (no single-task global window).
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.text import last_word, python_slice
from tablecraft.operators import profile
from tablecraft.operators.clean import drop_columns, drop_null_rows, fill_nulls, filter_rows
from tablecraft.operators.ordering import head_rows, row_at, row_index, tail_rows
from tablecraft.operators.udf import apply_function
from tablecraft.session import read_table

COLUMNS = ["enrollment_id", "course_name", "category", "student_name", "age", "country",
           "enrollment_date", "completion_status", "course_rating", "email", "grade"]


def read_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "enrollments").select(*COLUMNS)


def study_years(df: DataFrame) -> DataFrame:
    """Study year from the last word of the grade sentence, ordered by rating (best first).

    ``college_year`` is grade characters 13 to 39 (0-based, end exclusive);
    ``pos`` is the 1-based position under rating descending (NULLs last),
    then id.
    """
    out = df.select("enrollment_id", "course_rating",
                    last_word(F.col("grade")).alias("study_year"),
                    python_slice(F.col("grade"), 13, 39).alias("college_year"))
    return row_index(out, [F.col("course_rating").desc_nulls_last(), F.col("enrollment_id").asc()],
                     "pos", start=1)


def sorted_by_rating(df: DataFrame, ascending: bool = False) -> DataFrame:
    """Enrollments by rating in either direction with missing ratings last, with position."""
    key = F.col("course_rating").asc_nulls_last() if ascending else F.col("course_rating").desc_nulls_last()
    return row_index(df.select("enrollment_id", "course_rating"),
                     [key, F.col("enrollment_id").asc()], "pos", start=1)


def complete_row_index(df: DataFrame) -> DataFrame:
    """Gap-free 0-based index of complete rows ordered by id."""
    complete = drop_null_rows(df)
    return row_index(complete.select("enrollment_id"), [F.col("enrollment_id").asc()], "idx")


def rating_filter(df: DataFrame, rating: float = 5.0, min_age: int = 60) -> DataFrame:
    """Rows with the given rating or at least ``min_age``; NULL comparisons fail."""
    return filter_rows(df, (F.col("course_rating") == rating) | (F.col("age") >= min_age)) \
        .select("enrollment_id", "age", "course_rating")


def rating_extremes(df: DataFrame) -> DataFrame:
    """Highest and lowest course rating, and the lowest truncated toward zero."""
    return (df.agg(F.max("course_rating").alias("max_rating"),
                   F.min("course_rating").alias("min_rating"))
            .select("max_rating", "min_rating",
                    F.col("min_rating").cast("int").alias("min_rating_int")))


def rating_by_country(df: DataFrame) -> DataFrame:
    """Mean course rating per country; rows with no country are left out."""
    return profile.group_mean(df, "country", "course_rating", "mean_rating")


def generated_arrays(df: DataFrame, step: int = 5, points: int = 5, width: int = 3) -> DataFrame:
    """Per row with an age ``a``: a half-open range, evenly spaced values and small constants.

    ``rng`` is 0, step, ... below ``a`` (empty when a <= 0); ``spaced`` is
    ``points`` values from 0 to ``a`` inclusive; ``zeros``/``ones`` have
    ``width`` entries; ``eye_row`` is row ``a mod width`` of the identity.
    """
    a = F.col("age")
    rng = F.when(a > 0, F.sequence(F.lit(0), a - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>"))
    spaced = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                         lambda i: i.cast("double") * a.cast("double") / F.lit(float(points - 1)))
    eye = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                      lambda j: F.when(j == F.pmod(a, F.lit(width)), F.lit(1.0)).otherwise(F.lit(0.0)))
    return df.filter(a.isNotNull()).select(
        "enrollment_id", rng.cast("array<int>").alias("rng"), spaced.alias("spaced"),
        F.array_repeat(F.lit(0.0), width).alias("zeros"),
        F.array_repeat(F.lit(1.0), width).alias("ones"), eye.alias("eye_row"))


def rating_summary(age: pd.Series, rating: pd.Series) -> pd.DataFrame:
    """Example user function with several results per row.

    Gives the age next year, the rating as a percentage of the top mark, and
    a coarse band; missing inputs give missing results.
    """
    next_age = age.astype("Int64") + 1
    pct = rating.astype("float64") / 5.0 * 100.0
    band = pd.Series(pd.NA, index=rating.index, dtype="object")
    band[rating >= 4.0] = "high"
    band[(rating >= 2.5) & (rating < 4.0)] = "mid"
    band[rating < 2.5] = "low"
    return pd.DataFrame({"age_next_year": next_age, "rating_pct": pct, "rating_band": band})


def apply_rating_summary(df: DataFrame,
                         fn: Callable[..., pd.DataFrame] = rating_summary) -> DataFrame:
    """Apply a user's pandas function to age and rating, one row of results per row."""
    return apply_function(df, fn, ["age", "course_rating"],
                          "age_next_year int, rating_pct double, rating_band string",
                          keep=["enrollment_id", "age", "course_rating"])


def completion_by_category(df: DataFrame) -> DataFrame:
    """Rows per (category, completion status) and their share of the category's rows.

    Counts are a grouped aggregate first; the per-category total is a window
    over those few aggregated rows, never over the enrollment rows. NULL
    category and NULL status form their own groups.
    """
    counts = df.groupBy("category", "completion_status").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("rows") / total)


# --- jobs: (spark, tables_dir) -> DataFrame -------------------------------------

def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return study_years(read_enrollments(spark, tables_dir))


def schema_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.schema_profile(read_enrollments(spark, tables_dir))


def quartiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_quartiles(read_enrollments(spark, tables_dir), ["age", "course_rating"])


def approx_quartiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quartiles(read_enrollments(spark, tables_dir), ["age", "course_rating"])


def rating_extremes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_extremes(read_enrollments(spark, tables_dir))


def rating_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_by_country(read_enrollments(spark, tables_dir))


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_null_rows(read_enrollments(spark, tables_dir))


def filled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_nulls(read_enrollments(spark, tables_dir), numbers=0, text="Unknown")


def complete_row_index_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_row_index(read_enrollments(spark, tables_dir))


def row_at_report(spark: SparkSession, tables_dir: str, i: int = 2) -> DataFrame:
    return row_at(read_enrollments(spark, tables_dir), [F.col("enrollment_id").asc()], i)


def sorted_report(spark: SparkSession, tables_dir: str, ascending: bool = False) -> DataFrame:
    return sorted_by_rating(read_enrollments(spark, tables_dir), ascending)


def head_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return head_rows(read_enrollments(spark, tables_dir), n, [F.col("enrollment_id").asc()])


def tail_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return tail_rows(read_enrollments(spark, tables_dir), n, ["enrollment_id"])


def filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_filter(read_enrollments(spark, tables_dir))


def drop_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_columns(read_enrollments(spark, tables_dir), ["email", "grade"])


def generated_arrays_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generated_arrays(read_enrollments(spark, tables_dir))


def user_function_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_rating_summary(read_enrollments(spark, tables_dir))


def completion_by_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_by_category(read_enrollments(spark, tables_dir))


# --- reference SQL (DuckDB) for tests -----------------------------------------

ANALYSIS_SQL = r"""
SELECT enrollment_id, course_rating,
       CASE WHEN grade IS NULL OR regexp_full_match(grade, '\s*') THEN NULL
            ELSE regexp_extract(grade, '(\S+)\s*$', 1) END AS study_year,
       CASE WHEN grade IS NULL THEN NULL ELSE substr(grade, 14, 26) END AS college_year,
       row_number() OVER (ORDER BY course_rating DESC NULLS LAST, enrollment_id) AS pos
FROM enrollments
"""

SCHEMA_PROFILE_SQL = """
SELECT * FROM (VALUES
 ('enrollment_id', 'bigint', (SELECT count(enrollment_id) FROM enrollments), 1),
 ('course_name', 'string', (SELECT count(course_name) FROM enrollments), 2),
 ('category', 'string', (SELECT count(category) FROM enrollments), 3),
 ('student_name', 'string', (SELECT count(student_name) FROM enrollments), 4),
 ('age', 'int', (SELECT count(age) FROM enrollments), 5),
 ('country', 'string', (SELECT count(country) FROM enrollments), 6),
 ('enrollment_date', 'date', (SELECT count(enrollment_date) FROM enrollments), 7),
 ('completion_status', 'string', (SELECT count(completion_status) FROM enrollments), 8),
 ('course_rating', 'double', (SELECT count(course_rating) FROM enrollments), 9),
 ('email', 'string', (SELECT count(email) FROM enrollments), 10),
 ('grade', 'string', (SELECT count(grade) FROM enrollments), 11)
) AS t("column", data_type, non_null, ordinal)
"""

QUARTILES_SQL = """
SELECT 'age' AS "column", count(age) AS count, avg(age) AS mean, stddev_samp(age) AS std,
       CAST(min(age) AS DOUBLE) AS min, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
       quantile_cont(age, 0.75) AS q3, CAST(max(age) AS DOUBLE) AS max FROM enrollments
UNION ALL
SELECT 'course_rating', count(course_rating), avg(course_rating), stddev_samp(course_rating),
       min(course_rating), quantile_cont(course_rating, 0.25), quantile_cont(course_rating, 0.5),
       quantile_cont(course_rating, 0.75), max(course_rating) FROM enrollments
"""

RATING_EXTREMES_SQL = """
SELECT max(course_rating) AS max_rating, min(course_rating) AS min_rating,
       CAST(trunc(min(course_rating)) AS INTEGER) AS min_rating_int FROM enrollments
"""

RATING_BY_COUNTRY_SQL = """
SELECT country, avg(course_rating) AS mean_rating FROM enrollments
WHERE country IS NOT NULL GROUP BY country
"""

DROP_NULL_ROWS_SQL = """
SELECT * FROM enrollments
WHERE enrollment_id IS NOT NULL AND course_name IS NOT NULL AND category IS NOT NULL
  AND student_name IS NOT NULL AND age IS NOT NULL AND country IS NOT NULL
  AND enrollment_date IS NOT NULL AND completion_status IS NOT NULL
  AND course_rating IS NOT NULL AND NOT isnan(course_rating) AND email IS NOT NULL AND grade IS NOT NULL
"""

FILL_NULLS_SQL = """
SELECT enrollment_id, coalesce(course_name, 'Unknown') AS course_name,
       coalesce(category, 'Unknown') AS category, coalesce(student_name, 'Unknown') AS student_name,
       coalesce(age, 0) AS age, coalesce(country, 'Unknown') AS country, enrollment_date,
       coalesce(completion_status, 'Unknown') AS completion_status,
       coalesce(course_rating, 0.0) AS course_rating, coalesce(email, 'Unknown') AS email,
       coalesce(grade, 'Unknown') AS grade
FROM enrollments
"""

ROW_INDEX_SQL = f"""
SELECT enrollment_id, row_number() OVER (ORDER BY enrollment_id) - 1 AS idx
FROM ({DROP_NULL_ROWS_SQL})
"""

ROW_AT_SQL = "SELECT * FROM enrollments ORDER BY enrollment_id LIMIT 1 OFFSET 2"

SORTED_SQL = """
SELECT enrollment_id, course_rating,
       row_number() OVER (ORDER BY course_rating DESC NULLS LAST, enrollment_id) AS pos
FROM enrollments
"""

HEAD_SQL = "SELECT * FROM enrollments ORDER BY enrollment_id LIMIT 5"

TAIL_SQL = "SELECT * FROM enrollments ORDER BY enrollment_id DESC LIMIT 5"

FILTER_SQL = """
SELECT enrollment_id, age, course_rating FROM enrollments
WHERE coalesce(course_rating = 5.0, false) OR coalesce(age >= 60, false)
"""

DROP_COLUMNS_SQL = """
SELECT enrollment_id, course_name, category, student_name, age, country, enrollment_date,
       completion_status, course_rating FROM enrollments
"""

COMPLETION_BY_CATEGORY_SQL = """
SELECT category, completion_status, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM enrollments GROUP BY category, completion_status
"""
