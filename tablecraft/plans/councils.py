"""Councils: union four tagged council lists and enrich them with property measures.

The four lists arrive as one raw table with a ``source_file`` column. The
council type comes from the list's file name through a small literal
mapping. Prices and volumes arrive as text and are parsed strictly: only
plain numbers are read, everything else is NULL. Joins are left joins, so
every council row stays; a repeated measure key yields one row per match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numeric import parse_decimal_text, parse_percent_text, parse_whole_number_text
from tablecraft.operators.combine import left_enrich, left_enrich_on, tag_from_mapping
from tablecraft.session import read_table
from tablecraft.sources.files import read_csv_strings

# Council list file name -> council type.
COUNCIL_TYPES = {
    "district_councils.csv": "District Council",
    "london_boroughs.csv": "London Borough",
    "metropolitan_districts.csv": "Metropolitan District",
    "unitary_authorities.csv": "Unitary Authority",
}
UNION_COLUMNS = ["council", "county", "council_type"]
REPORT_COLUMNS = UNION_COLUMNS + ["avg_price_nov_2019", "sales_volume_sep_2019"]


def tag_lists(lists: DataFrame) -> DataFrame:
    """Tag each council row with its type from the list it came from; repeats kept."""
    out = lists.select("council", "county",
                       tag_from_mapping(F.col("source_file"), COUNCIL_TYPES).alias("council_type"))
    if out.columns != UNION_COLUMNS:
        raise ValueError(f"unexpected union columns {out.columns}")
    return out


def read_council_csvs(spark: SparkSession, folder: str, rows: int | None = None) -> DataFrame:
    """Read the four council list CSV files (header, all strings) as one tagged table; repeats are kept.

    Raises a ValueError if a list has other columns than council and county, or if the
    union hasn't as many rows as were written (``rows``).
    """
    lists = []
    for name, council_type in COUNCIL_TYPES.items():
        lines = read_csv_strings(spark, f"{folder.rstrip('/')}/{name}")
        if lines.columns != ["council", "county"]:
            raise ValueError(f"{name} has the columns {lines.columns}")
        lists.append(lines.withColumn("council_type", F.lit(council_type)))
    out = reduce(DataFrame.unionByName, lists)
    if rows is not None and out.count() != rows:
        raise ValueError(f"the lists have {out.count()} rows, not {rows}")
    return out


def price_measure(prices: DataFrame) -> DataFrame:
    """``local_authority`` and the 2019 average price read as a plain decimal."""
    return prices.select("local_authority",
                         parse_decimal_text(F.col("avg_price_nov_2019")).alias("avg_price_nov_2019"))


def volume_measure(volumes: DataFrame) -> DataFrame:
    """``local_authority`` and the 2019 sales volume read as a whole number."""
    return volumes.select("local_authority",
                          parse_whole_number_text(F.col("sales_volume_sep_2019")).alias("sales_volume_sep_2019"))


def property_report(union: DataFrame, prices: DataFrame, volumes: DataFrame,
                    trimmed: bool = False) -> DataFrame:
    """Councils left-joined with price, then volume, on exact (or trimmed) names."""
    p, v = price_measure(prices), volume_measure(volumes)
    if trimmed:
        out = left_enrich_on(union, [(p.withColumnRenamed("local_authority", "__p_la"),
                                      F.trim("council"), F.trim("__p_la")),
                                     (v.withColumnRenamed("local_authority", "__v_la"),
                                      F.trim("council"), F.trim("__v_la"))])
        return out.select(*REPORT_COLUMNS)
    out = left_enrich(union, [(p, "local_authority"), (v, "local_authority")], "council")
    return out.select(*REPORT_COLUMNS)


def join_counts(union: DataFrame, report: DataFrame) -> DataFrame:
    """Row counts before and after the joins, and how many rows found each measure.

    One aggregate over both inputs tagged by side, so no join is needed.
    """
    before = union.select(F.lit(True).alias("__before"),
                          F.lit(None).cast("double").alias("avg_price_nov_2019"),
                          F.lit(None).cast("int").alias("sales_volume_sep_2019"))
    after = report.select(F.lit(False).alias("__before"), "avg_price_nov_2019", "sales_volume_sep_2019")
    return before.unionByName(after).agg(
        F.count_if(F.col("__before")).alias("rows_before"),
        F.count_if(~F.col("__before")).alias("rows_after"),
        F.count("avg_price_nov_2019").alias("price_matches"),
        F.count("sales_volume_sep_2019").alias("volume_matches"))


def price_change_check(prices: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare the stated percentage change with the one computed from the two prices."""
    p19 = parse_decimal_text(F.col("avg_price_nov_2019"))
    p18 = parse_decimal_text(F.col("avg_price_nov_2018"))
    stated = parse_percent_text(F.col("difference"))
    computed = F.when(p18 != 0, (p19 - p18) / p18 * F.lit(100.0))
    return (prices.select("local_authority", stated.alias("stated_pct"), computed.alias("computed_pct"))
            .withColumn("matches", F.when(F.col("stated_pct").isNotNull() & F.col("computed_pct").isNotNull(),
                                          F.abs(F.col("stated_pct") - F.col("computed_pct")) <= tolerance)))


def type_counts(union: DataFrame, report: DataFrame) -> DataFrame:
    """Rows per council type in the union and in the report, and whether they agree."""
    u = union.groupBy("council_type").agg(F.count(F.lit(1)).alias("rows"))
    r = report.groupBy("council_type").agg(F.count(F.lit(1)).alias("report_rows"))
    return (u.join(r, "council_type", "left")
            .select("council_type", "rows",
                    F.coalesce(F.col("report_rows"), F.lit(0)).cast("long").alias("report_rows"))
            .withColumn("keeps_count", F.col("rows") == F.col("report_rows")))


# --- jobs: (spark, tables_dir) -> DataFrame -------------------------------------

def _inputs(spark: SparkSession, tables_dir: str):
    union = tag_lists(read_table(spark, tables_dir, "council_lists"))
    return union, read_table(spark, tables_dir, "area_prices"), read_table(spark, tables_dir, "area_volumes")


def union_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_lists(read_table(spark, tables_dir, "council_lists"))


def property_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return property_report(*_inputs(spark, tables_dir))


def property_report_trimmed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return property_report(*_inputs(spark, tables_dir), trimmed=True)


def join_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    union, prices, volumes = _inputs(spark, tables_dir)
    return join_counts(union, property_report(union, prices, volumes))


def price_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_change_check(read_table(spark, tables_dir, "area_prices"))


def type_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    union, prices, volumes = _inputs(spark, tables_dir)
    return type_counts(union, property_report(union, prices, volumes))


# --- reference SQL (DuckDB) for tests -----------------------------------------

COUNCIL_UNION_SQL = """
SELECT council, county, CASE source_file
    WHEN 'district_councils.csv' THEN 'District Council'
    WHEN 'london_boroughs.csv' THEN 'London Borough'
    WHEN 'metropolitan_districts.csv' THEN 'Metropolitan District'
    WHEN 'unitary_authorities.csv' THEN 'Unitary Authority' END AS council_type
FROM council_lists
"""

_PRICE_SQL = r"""SELECT local_authority,
  CASE WHEN regexp_full_match(avg_price_nov_2019, '[+-]?(\d+\.?\d*|\.\d+)')
       THEN TRY_CAST(avg_price_nov_2019 AS DOUBLE) END AS avg_price_nov_2019 FROM area_prices"""

_VOLUME_SQL = r"""SELECT local_authority,
  CASE WHEN regexp_full_match(sales_volume_sep_2019, '[+-]?\d+(\.0+)?')
       THEN TRY_CAST(regexp_replace(sales_volume_sep_2019, '\.0+$', '') AS INTEGER) END
    AS sales_volume_sep_2019 FROM area_volumes"""

PROPERTY_REPORT_SQL = f"""
SELECT u.council, u.county, u.council_type, p.avg_price_nov_2019, v.sales_volume_sep_2019
FROM ({COUNCIL_UNION_SQL}) u
LEFT JOIN ({_PRICE_SQL}) p ON u.council = p.local_authority
LEFT JOIN ({_VOLUME_SQL}) v ON u.council = v.local_authority
"""

PROPERTY_REPORT_TRIMMED_SQL = f"""
SELECT u.council, u.county, u.council_type, p.avg_price_nov_2019, v.sales_volume_sep_2019
FROM ({COUNCIL_UNION_SQL}) u
LEFT JOIN ({_PRICE_SQL}) p ON trim(u.council, ' ') = trim(p.local_authority, ' ')
LEFT JOIN ({_VOLUME_SQL}) v ON trim(u.council, ' ') = trim(v.local_authority, ' ')
"""

PRICE_CHANGE_SQL = r"""
WITH p AS (
  SELECT local_authority,
    CASE WHEN regexp_full_match(difference, '[+-]?(\d+\.?\d*|\.\d+)%')
         THEN TRY_CAST(rtrim(difference, '%') AS DOUBLE) END AS stated_pct,
    CASE WHEN regexp_full_match(avg_price_nov_2019, '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(avg_price_nov_2019 AS DOUBLE) END AS p19,
    CASE WHEN regexp_full_match(avg_price_nov_2018, '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(avg_price_nov_2018 AS DOUBLE) END AS p18
  FROM area_prices)
SELECT local_authority, stated_pct,
       CASE WHEN p18 <> 0 THEN (p19 - p18) / p18 * 100 END AS computed_pct,
       CASE WHEN stated_pct IS NOT NULL AND p18 <> 0 AND p19 IS NOT NULL
            THEN abs(stated_pct - (p19 - p18) / p18 * 100) <= 0.005 END AS matches
FROM p
"""

TYPE_COUNTS_SQL = f"""
WITH u AS ({COUNCIL_UNION_SQL}), r AS ({PROPERTY_REPORT_SQL})
SELECT a.council_type, a.rows, b.report_rows, a.rows = b.report_rows AS keeps_count
FROM (SELECT council_type, count(*) AS rows FROM u GROUP BY 1) a
JOIN (SELECT council_type, count(*) AS report_rows FROM r GROUP BY 1) b USING (council_type)
"""

JOIN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({COUNCIL_UNION_SQL})) AS rows_before,
       count(*) AS rows_after, count(avg_price_nov_2019) AS price_matches,
       count(sales_volume_sep_2019) AS volume_matches
FROM ({PROPERTY_REPORT_SQL})
"""
