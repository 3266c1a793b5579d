"""Look before casting: how the text columns of the raw tables are written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.profile import text_shapes
from tablecraft.session import read_table

#: Raw tables and their text columns.
TEXT_COLUMNS = {
    "retail_events": ["event_time", "country", "device", "source", "promo_code", "email"],
    "council_lists": ["source_file", "council", "county"],
    "area_prices": ["local_authority", "avg_price_nov_2019", "avg_price_nov_2018", "difference"],
    "area_volumes": ["local_authority", "sales_volume_sep_2019", "sales_volume_sep_2018"],
}


def raw_text_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes of all text values of the raw tables, with their frequency and an example, so that odd ones show."""
    shapes = [text_shapes(read_table(spark, tables_dir, name).select(*columns)).select(F.lit(name).alias("table"), "*")
              for name, columns in TEXT_COLUMNS.items()]
    return reduce(DataFrame.unionByName, shapes)


# --- reference SQL (DuckDB) for tests -----------------------------------------

_COLUMN_SQL = r"""
SELECT '{table}' AS "table", '{column}' AS "column",
       regexp_replace(regexp_replace({column}, '\p{{L}}+', 'a', 'g'), '\p{{Nd}}+', '9', 'g') AS shape, count(*) AS "rows",
       count(*) / (SELECT count(*) FROM {table}) AS share, count(DISTINCT {column}) AS distinct_values, min({column}) AS example
FROM {table} GROUP BY shape"""
RAW_TEXT_SHAPES_SQL = " UNION ALL ".join(_COLUMN_SQL.format(table=t, column=c) for t, columns in TEXT_COLUMNS.items() for c in columns)
