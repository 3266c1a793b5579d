"""Retail events: clean raw shop events, then profile and report on them.

Raw events arrive with a declared, all-nullable ten-column schema. Cleaning
parses the time, normalizes text, turns blanks to NULL, drops exact repeats
and keeps rows with a valid quantity and price. Every report below reads the
cleaned rows.

Plan shape: the scan reads only the declared columns; normalization and the
validity filter run inside the scan's code-generated stage; exact
de-duplication deals rows into parts of moderate size, then is one
partial-then-final aggregate (both shuffles hashed on the whole row, so hot
products or users cannot skew them). Group reports add
one more shuffle on their key after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numeric import (floor_div_mod, hash_int_range, hash_uniform,
                                          safe_divide, safe_sqrt)
from tablecraft.functions.temporal import ISO_DATETIME, parse_iso_timestamp
from tablecraft.functions.text import blank_to_null
from tablecraft.operators import profile
from tablecraft.operators.clean import classify, dedup_rows
from tablecraft.session import job_dir, read_table
from tablecraft.sources.sinks import write_csv, write_parquet, write_partitioned

RAW_SCHEMA = ("event_time string, user_id int, product_id int, country string, device string, "
              "source string, price double, quantity int, promo_code string, email string")
RAW_COLUMNS = ["event_time", "user_id", "product_id", "country", "device", "source", "price",
               "quantity", "promo_code", "email"]
CLEAN_SCHEMA = RAW_SCHEMA + ", event_ts timestamp, line_amount double, event_date date"
CLEAN_COLUMNS = RAW_COLUMNS + ["event_ts", "line_amount", "event_date"]
SQL_FORM_COLUMNS = ["country", "device", "source", "promo_code", "email", "event_time", "user_id",
                    "product_id", "price", "quantity", "line_amount", "event_date"]
HOT_PRODUCT = 1000


def read_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with the declared ten-column schema."""
    return read_table(spark, tables_dir, "retail_events", RAW_SCHEMA)


def valid_line(price, quantity):
    """The validity rule: quantity at least 1 and a positive, real price."""
    return (quantity >= 1) & (price > 0) & ~F.isnan(price)


def normalize_events(raw: DataFrame) -> DataFrame:
    """Trim and re-case the text columns and turn blank country and promo code to NULL."""
    return raw.withColumns({
        "country": blank_to_null(F.trim("country")),
        "device": F.lower(F.trim("device")),
        "source": F.lower(F.trim("source")),
        "promo_code": blank_to_null(F.upper(F.trim("promo_code"))),
        "email": F.lower(F.trim("email")),
    })


def clean_events(raw: DataFrame) -> DataFrame:
    """The cleaned event table: 13 columns, one row per distinct valid event.

    Rows with an unreadable time stay, with NULL ``event_ts`` and
    ``event_date``. The validity filter is written before the de-duplication
    so it runs map-side and shrinks the shuffle.
    """
    norm = normalize_events(raw.select(*RAW_COLUMNS))
    valid = norm.filter(valid_line(F.col("price"), F.col("quantity")))  # NULL fails, and stays pushable
    distinct = dedup_rows(valid)
    ts = parse_iso_timestamp(F.col("event_time"))
    return distinct.withColumns({
        "event_ts": ts,
        "line_amount": F.col("price") * F.col("quantity"),
        "event_date": F.to_date(ts),
    }).select(*CLEAN_COLUMNS)


# The ISO pattern as a Spark SQL string literal inside a format template:
# backslashes doubled for the literal, braces doubled for str.format.
_ISO_IN_SQL = (ISO_DATETIME.replace("\\", "\\\\").replace("{", "{{").replace("}", "}}"))

SQL_STAGES = {
    "normalized": """
        SELECT NULLIF(trim(country), '') AS country,
               lower(trim(device)) AS device,
               lower(trim(source)) AS source,
               NULLIF(upper(trim(promo_code)), '') AS promo_code,
               lower(trim(email)) AS email,
               event_time, user_id, product_id, price, quantity
        FROM {raw}""",
    "dealt": "SELECT /*+ REBALANCE(part) */ *, xxhash64(*) AS part FROM {normalized}",
    "distinct": "SELECT DISTINCT * EXCEPT (part) FROM {dealt}",
    "valid": """
        SELECT * FROM {distinct}
        WHERE quantity >= 1 AND price > 0 AND NOT isnan(price)""",
    "clean": f"""
        SELECT *, price * quantity AS line_amount,
               to_date(CASE WHEN event_time RLIKE '{_ISO_IN_SQL}'
                            THEN try_cast(event_time AS TIMESTAMP) END) AS event_date
        FROM {{valid}}""",
}


def clean_events_sql(spark: SparkSession, raw: DataFrame, prefix: str = "retail") -> DataFrame:
    """The same cleaning as chained SQL views: raw, normalized, dealt, distinct, valid, clean.

    Registers ``{prefix}_raw`` and one view per stage; returns the last view
    with the twelve columns of the SQL form (no parsed timestamp).
    """
    names = {"raw": f"{prefix}_raw"}
    raw.select(*RAW_COLUMNS).createOrReplaceTempView(names["raw"])
    for stage, text in SQL_STAGES.items():
        names[stage] = f"{prefix}_{stage}"
        spark.sql(text.format(**names)).createOrReplaceTempView(names[stage])
    return spark.table(names["clean"]).select(*SQL_FORM_COLUMNS)


# --- reports over cleaned rows -------------------------------------------------

def revenue_by_country(clean: DataFrame) -> DataFrame:
    """Rows, revenue and distinct users per country (NULL kept), revenue descending."""
    return (clean.groupBy("country")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("line_amount").alias("revenue"),
                 F.count_distinct("user_id").alias("unique_users"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first()))


def top_products(clean: DataFrame, k: int | None = None) -> DataFrame:
    """Units sold and revenue per product, revenue descending; every product unless ``k``."""
    out = (clean.groupBy("product_id")
           .agg(F.sum("quantity").cast("long").alias("units_sold"),
                F.sum("line_amount").alias("revenue"))
           .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first()))
    return out.limit(k) if k is not None else out


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and distinct users per event date, date ascending (NULL date first)."""
    return (clean.groupBy("event_date")
            .agg(F.sum("line_amount").alias("revenue"),
                 F.count_distinct("user_id").alias("unique_users"))
            .orderBy(F.col("event_date").asc_nulls_first()))


def approx_daily_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per event date from a HyperLogLog++ sketch.

    The sketch is a fixed-size partial aggregate, so wide tables never move
    user ids through the shuffle.
    """
    return (clean.groupBy("event_date")
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def distinct_counts(clean: DataFrame) -> DataFrame:
    """Exact distinct users, products and countries."""
    return profile.distinct_counts(clean, {"unique_users": "user_id",
                                           "unique_products": "product_id",
                                           "unique_countries": "country"})


def null_counts(clean: DataFrame) -> DataFrame:
    """NULLs per cleaned column, one row per column."""
    return profile.null_counts(clean)


def describe_numeric(clean: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of price, quantity and line amount."""
    return profile.describe_numeric(clean, ["price", "quantity", "line_amount"])


def table_shape(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Row and column counts of the raw and the cleaned tables."""
    return (profile.table_shape(raw, "raw")
            .unionByName(profile.table_shape(clean, "clean")))


def user_baskets(clean: DataFrame, hot_product: int = HOT_PRODUCT) -> DataFrame:
    """Per user and date: the sorted product list (repeats kept), its distinct set, size and hot flag.

    Events are first counted per (user, date, product) with a map-side
    partial aggregate, so a user's daily group gathers one (product, count)
    entry per distinct product rather than one entry per event; the sorted
    list with repeats is expanded from those counts.
    """
    per_product = (clean.filter(F.col("user_id").isNotNull())
                   .groupBy("user_id", "event_date", "product_id").agg(F.count(F.lit(1)).alias("times")))
    # Events without a product keep their user-day (with an empty basket) but
    # add no entry.
    baskets = (per_product.groupBy("user_id", "event_date")
               .agg(F.array_sort(F.collect_list(F.struct("product_id", "times"))).alias("entries"))
               .withColumn("entries", F.filter("entries", lambda e: e["product_id"].isNotNull())))
    products = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["product_id"], e["times"].cast("int"))))
    distinct = F.transform("entries", lambda e: e["product_id"])
    return baskets.select(
        "user_id", "event_date", products.alias("products"), distinct.alias("distinct_products"),
        F.aggregate("entries", F.lit(0), lambda acc, e: acc + e["times"].cast("int")).alias("n"),
        F.exists("entries", lambda e: e["product_id"] == hot_product).alias("has_hot"),
        F.array_append(distinct, F.lit(0)).alias("added"))


def device_count_map(clean: DataFrame) -> DataFrame:
    """Per user, a map from device to event count (NULL devices left out), and its total.

    Counts per (user, device) first, so the per-user step only gathers one
    entry per distinct device.
    """
    per_device = (clean.filter(F.col("user_id").isNotNull())
                  .groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("n")))
    entry = F.when(F.col("device").isNotNull(), F.struct("device", "n"))
    return (per_device.groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("devices"),
                 F.coalesce(F.sum(F.when(F.col("device").isNotNull(), F.col("n"))),
                            F.lit(0)).cast("long").alias("total")))


def random_columns(clean: DataFrame, seed: int = 42, lo: int = 1, hi: int = 7) -> DataFrame:
    """Repeatable uniform ``u`` in [0, 1) and integer ``n`` in [lo, hi) per cleaned row.

    Values come from a hash of the seed and the row's columns, so they do
    not depend on partitioning, order or retries.
    """
    cols = [F.col(c) for c in RAW_COLUMNS]
    return clean.select("event_time", "user_id", "product_id",
                        hash_uniform(seed, *cols).alias("u"),
                        hash_int_range(seed + 1, lo, hi, *cols).alias("n"))


# --- per raw row ---------------------------------------------------------------

def price_class(raw: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Price against a threshold (less, equal, greater) and quantity parity per raw row."""
    price, qty = F.col("price"), F.col("quantity")
    cls = classify(price, [(price.isNull() | F.isnan(price), None),
                           (price < threshold, "less"),
                           (price == threshold, "equal")], "greater")
    cls = F.when(~(price.isNull() | F.isnan(price)), cls)
    parity = classify(qty, [(F.pmod(qty, F.lit(2)) == 0, "even")], "odd")
    return raw.select("price", "quantity", cls.alias("price_class"),
                      F.when(qty.isNotNull(), parity).alias("parity"))


def line_arithmetic(raw: DataFrame, rate: float = 0.2) -> DataFrame:
    """Amount, taxed price, squared and root price, and price per unit per raw row."""
    price, qty = F.col("price"), F.col("quantity")
    return raw.select(
        "price", "quantity",
        (price * qty).alias("amount"),
        (price * F.lit(1.0 + rate)).alias("taxed"),
        F.pow(price, F.lit(2.0)).alias("squared"),
        safe_sqrt(price).alias("root"),
        safe_divide(price, qty).alias("per_unit"))


def floor_div_mod_quantity(raw: DataFrame, d: int = 2) -> DataFrame:
    """Python-style floor division and remainder of quantity by ``d``."""
    q, r = floor_div_mod(F.col("quantity"), F.lit(d))
    return (raw.filter(F.col("quantity").isNotNull())
            .select("quantity", q.alias("q"), r.alias("r")))


# --- jobs: (spark, tables_dir) -> DataFrame -------------------------------------

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_events(read_raw_events(spark, tables_dir))


def clean_and_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw events, write them as header CSV and as Parquet, return the stored rows."""
    out_dir = out_dir or job_dir(spark, "retail-clean")
    # Cleaning (with its de-duplication shuffle) runs once: Parquet is
    # written first and the CSV export reads the stored columns back.
    write_parquet(_clean(spark, tables_dir), f"{out_dir}/parquet_cleaned")
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(f"{out_dir}/parquet_cleaned")
    write_csv(stored, f"{out_dir}/csv_cleaned")
    return stored


def clean_and_export_sql(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The SQL-view form of the cleaning, written as header CSV and Parquet."""
    out_dir = out_dir or job_dir(spark, "retail-clean-sql")
    write_parquet(clean_events_sql(spark, read_raw_events(spark, tables_dir)), f"{out_dir}/parquet_cleaned")
    stored = spark.read.parquet(f"{out_dir}/parquet_cleaned").select(*SQL_FORM_COLUMNS)
    write_csv(stored, f"{out_dir}/csv_cleaned")
    return stored


def export_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned events partitioned by country and date; return them read back."""
    out_dir = out_dir or job_dir(spark, "retail-partitioned")
    path = write_partitioned(_clean(spark, tables_dir), f"{out_dir}/by_country_date",
                             ["country", "event_date"])
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def revenue_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_country(_clean(spark, tables_dir))


def top_products_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(_clean(spark, tables_dir))


def daily_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(_clean(spark, tables_dir))


def approx_daily_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_users(_clean(spark, tables_dir))


def distinct_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_counts(_clean(spark, tables_dir))


def null_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(_clean(spark, tables_dir))


def describe_numeric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_numeric(_clean(spark, tables_dir))


def table_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_events(spark, tables_dir)
    return table_shape(raw, clean_events(raw))


def user_baskets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_baskets(_clean(spark, tables_dir))


def device_count_map_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_count_map(_clean(spark, tables_dir))


def random_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_columns(_clean(spark, tables_dir))


def price_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_class(read_raw_events(spark, tables_dir))


def line_arithmetic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_arithmetic(read_raw_events(spark, tables_dir))


def floor_div_mod_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return floor_div_mod_quantity(read_raw_events(spark, tables_dir))


# --- reference SQL (DuckDB) for tests -----------------------------------------

CLEAN_EVENTS_SQL = r"""
SELECT event_time, user_id, product_id, country, device, source, price, quantity, promo_code, email,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_ts,
       price * quantity AS line_amount,
       CAST(CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(event_time AS TIMESTAMP) END AS DATE) AS event_date
FROM (
  SELECT DISTINCT event_time, user_id, product_id,
         NULLIF(trim(country, ' '), '') AS country,
         lower(trim(device, ' ')) AS device,
         lower(trim(source, ' ')) AS source,
         price, quantity,
         NULLIF(upper(trim(promo_code, ' ')), '') AS promo_code,
         lower(trim(email, ' ')) AS email
  FROM retail_events
  WHERE quantity >= 1 AND price > 0 AND NOT isnan(price)
)
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS rows, sum(line_amount) AS revenue,
       count(DISTINCT user_id) AS unique_users
FROM ({CLEAN_EVENTS_SQL}) GROUP BY country ORDER BY revenue DESC
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, sum(line_amount) AS revenue
FROM ({CLEAN_EVENTS_SQL}) GROUP BY product_id ORDER BY revenue DESC
"""

DAILY_REVENUE_SQL = f"""
SELECT event_date, sum(line_amount) AS revenue, count(DISTINCT user_id) AS unique_users
FROM ({CLEAN_EVENTS_SQL}) GROUP BY event_date ORDER BY event_date
"""

DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT user_id) AS unique_users, count(DISTINCT product_id) AS unique_products,
       count(DISTINCT country) AS unique_countries
FROM ({CLEAN_EVENTS_SQL})
"""

NULL_COUNTS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT column_name AS "column", null_count FROM (
  SELECT 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS null_count FROM c
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM c
  UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM c
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM c
  UNION ALL SELECT 'device', count(*) FILTER (WHERE device IS NULL) FROM c
  UNION ALL SELECT 'source', count(*) FILTER (WHERE source IS NULL) FROM c
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM c
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM c
  UNION ALL SELECT 'promo_code', count(*) FILTER (WHERE promo_code IS NULL) FROM c
  UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL) FROM c
  UNION ALL SELECT 'event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM c
  UNION ALL SELECT 'line_amount', count(*) FILTER (WHERE line_amount IS NULL) FROM c
  UNION ALL SELECT 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM c
)
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT 'price' AS "column", count(price) AS count, avg(price) AS mean, stddev_samp(price) AS stddev,
       min(price) AS min, max(price) AS max FROM c
UNION ALL
SELECT 'quantity', count(quantity), avg(quantity), stddev_samp(quantity),
       CAST(min(quantity) AS DOUBLE), CAST(max(quantity) AS DOUBLE) FROM c
UNION ALL
SELECT 'line_amount', count(line_amount), avg(line_amount), stddev_samp(line_amount),
       min(line_amount), max(line_amount) FROM c
"""

TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows, 10 AS columns FROM retail_events
UNION ALL
SELECT 'clean', count(*), 13 FROM ({CLEAN_EVENTS_SQL})
"""

CLEAN_EVENTS_SQL_FORM_SQL = f"""
SELECT country, device, source, promo_code, email, event_time, user_id, product_id, price, quantity,
       line_amount, event_date
FROM ({CLEAN_EVENTS_SQL})
"""

DEVICE_COUNT_MAP_TOTALS_SQL = f"""
SELECT user_id, count(device) AS total FROM ({CLEAN_EVENTS_SQL})
WHERE user_id IS NOT NULL GROUP BY user_id
"""

PRICE_CLASS_SQL = """
SELECT price, quantity,
       CASE WHEN price IS NULL OR isnan(price) THEN NULL
            WHEN price < 100.0 THEN 'less' WHEN price = 100.0 THEN 'equal' ELSE 'greater' END
         AS price_class,
       CASE WHEN quantity IS NULL THEN NULL WHEN quantity % 2 = 0 THEN 'even' ELSE 'odd' END
         AS parity
FROM retail_events
"""

LINE_ARITHMETIC_SQL = """
SELECT price, quantity, price * quantity AS amount, price * 1.2 AS taxed,
       power(price, 2) AS squared,
       CASE WHEN price < 0 THEN NULL ELSE sqrt(price) END AS root,
       CASE WHEN quantity = 0 THEN NULL ELSE price / quantity END AS per_unit
FROM retail_events
"""

FLOOR_DIV_MOD_SQL = """
SELECT quantity, CAST(floor(quantity / 2) AS INTEGER) AS q,
       CAST(quantity - floor(quantity / 2) * 2 AS INTEGER) AS r
FROM retail_events WHERE quantity IS NOT NULL
"""
