"""Property market per county, from the council lists and their price and volume tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numeric import parse_decimal_text, parse_whole_number_text
from tablecraft.session import read_table


def agreed(value: Column) -> Column:
    """Aggregate: the one number that a group's rows give; NULL if they give none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def measures_by_name(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Prices and volumes of both years for each area name without surrounding spaces, one row a name."""
    name = F.trim("local_authority").alias("name")
    price = prices.groupBy(name).agg(*[agreed(parse_decimal_text(F.col(f"avg_price_nov_{y}"))).alias(f"price_{y}") for y in (2019, 2018)])
    volume = volumes.groupBy(name).agg(*[agreed(parse_whole_number_text(F.col(f"sales_volume_sep_{y}"))).alias(f"sales_{y}") for y in (2019, 2018)])
    return price.join(volume, "name", "full_outer")


def county_market(councils: DataFrame, prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Sales of both years per county, average prices weighted by sales, and the change in price.

    Both averages take only councils with both prices and a 2019 volume, and the same weights, so that they compare like with like.
    Repeated council rows count once; councils without measures still count as councils.
    """
    known = councils.distinct().withColumn("name", F.trim("council")).join(measures_by_name(prices, volumes), "name", "left")
    weight = F.when(F.col("price_2019").isNotNull() & F.col("price_2018").isNotNull(), F.col("sales_2019"))
    average = {y: F.try_divide(F.sum(F.col(f"price_{y}") * weight), F.sum(weight)).alias(f"avg_price_{y}") for y in (2019, 2018)}
    market = known.groupBy("county").agg(F.count("*").alias("councils"), F.sum("sales_2019").alias("sales_2019"),
                                         F.sum("sales_2018").alias("sales_2018"), average[2019], average[2018])
    change = F.try_divide(F.col("avg_price_2019") - F.col("avg_price_2018"), F.col("avg_price_2018")) * 100
    return market.withColumn("price_change_pct", change)


def county_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_market(*[read_table(spark, tables_dir, name) for name in ("council_lists", "area_prices", "area_volumes")])


# --- reference SQL (DuckDB) for tests -----------------------------------------

def _agreed_sql(column: str, pattern: str, kind: str) -> str:
    number = f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS {kind}) END"
    return f"CASE WHEN count(DISTINCT {number}) = 1 THEN min({number}) END"


_DECIMAL, _WHOLE = r"[+-]?(\d+\.?\d*|\.\d+)", r"[+-]?\d+(\.0+)?"
COUNTY_MARKET_SQL = f"""
WITH p AS (SELECT trim(local_authority, ' ') AS name, {_agreed_sql("avg_price_nov_2019", _DECIMAL, "DOUBLE")} AS p19,
                  {_agreed_sql("avg_price_nov_2018", _DECIMAL, "DOUBLE")} AS p18 FROM area_prices GROUP BY ALL),
v AS (SELECT trim(local_authority, ' ') AS name, {_agreed_sql("sales_volume_sep_2019", _WHOLE, "INTEGER")} AS v19,
             {_agreed_sql("sales_volume_sep_2018", _WHOLE, "INTEGER")} AS v18 FROM area_volumes GROUP BY ALL),
k AS (SELECT c.county, v19, v18, p19, p18, CASE WHEN p19 IS NOT NULL AND p18 IS NOT NULL THEN v19 END AS w
      FROM (SELECT DISTINCT * FROM council_lists) c LEFT JOIN p ON p.name = trim(council, ' ') LEFT JOIN v ON v.name = trim(council, ' ')),
m AS (SELECT county, count(*) AS councils, sum(v19) AS sales_2019, sum(v18) AS sales_2018,
             sum(p19 * w) / nullif(sum(w), 0) AS a19, sum(p18 * w) / nullif(sum(w), 0) AS a18 FROM k GROUP BY county)
SELECT *, (a19 - a18) / nullif(a18, 0) * 100 FROM m
"""
