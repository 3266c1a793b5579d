"""Loading what is valid, and keeping the rest with the reasons.

Rules are declared per table. ``with_broken_rules`` tests all of them on every row at
once, so a row is judged by itself and one bad row never holds up the others.
``load_valid_rows`` appends rows that break no rule to a typed catalog table and the
others, whole, to a quarantine table beside it.

References are tested against rows that were really loaded. Load parents first, and a
quarantined parent takes its children along.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.sources.tables import create_table, table_append

BROKEN_TYPE = "array<struct<column: string, rule: string>>"


@dataclass(frozen=True)
class Rule:
    """One rule for one column. NULL breaks only ``required``."""
    column: str
    name: str
    limits: tuple = ()
    parent: tuple[str, str] | None = None


def required(column: str) -> Rule:
    return Rule(column, "required")


def max_length(column: str, characters: int) -> Rule:
    return Rule(column, "length", (characters,))


def one_of(column: str, values: list[str]) -> Rule:
    return Rule(column, "domain", tuple(values))


def between(column: str, low, high) -> Rule:
    return Rule(column, "range", (low, high))


def unique(column: str) -> Rule:
    """Every row whose value another row has too breaks this."""
    return Rule(column, "unique")


def reference(column: str, table: str, key: str) -> Rule:
    """The value must be a ``key`` of the loaded rows of ``table``."""
    return Rule(column, "reference", parent=(table, key))


def _breaks_alone(rule: Rule) -> Column:
    """Whether a row breaks a rule that needs no other row."""
    value = F.col(rule.column)
    return {"required": lambda: value.isNull(),
            "length": lambda: F.char_length(value) > rule.limits[0],
            "domain": lambda: ~value.isin(*rule.limits),
            "range": lambda: ~value.between(*rule.limits)}[rule.name]()


def _breaking_values(rows: DataFrame, rule: Rule, loaded: dict[str, DataFrame]) -> DataFrame:
    """The values that break a rule by what is in other rows. Only keys are shuffled, each once a task."""
    values = rows.select(rule.column).filter(F.col(rule.column).isNotNull())
    if rule.name == "unique":
        return values.groupBy(rule.column).agg(F.count("*").alias("__holders")).filter("__holders > 1").drop("__holders")
    table, key = rule.parent
    return values.distinct().join(loaded[table].select(F.col(key).alias(rule.column)), rule.column, "left_anti")


def with_broken_rules(rows: DataFrame, rules: list[Rule], loaded: dict[str, DataFrame] | None = None,
                      name: str = "broken") -> DataFrame:
    """Add the array column ``name``: column and rule of each rule that the row breaks, in the order of ``rules``.

    ``loaded`` holds the parent tables by name. Values with a broken uniqueness or reference
    are found first, from distinct keys; they are few, so adaptive execution can send them to the rows.
    """
    out, tests = rows, []
    for i, rule in enumerate(rules):
        if rule.name in ("unique", "reference"):
            mark = f"__broken_{i}"
            bad = _breaking_values(rows, rule, loaded or {}).withColumn(mark, F.lit(True))
            out = out.join(bad, rule.column, "left")
            broken = F.col(mark)
        else:
            broken = _breaks_alone(rule)
        tests.append(F.when(broken, F.struct(F.lit(rule.column).alias("column"), F.lit(rule.name).alias("rule"))))
    return out.select(*rows.columns, (F.array_compact(F.array(*tests)) if tests else F.array()).cast(BROKEN_TYPE).alias(name))


def load_valid_rows(rows: DataFrame, rules: list[Rule], table: str, location: str,
                    loaded: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Append valid rows to ``table`` and the others to ``<table>_quarantine``; both are created if missing.

    Returns the two tables. Quarantined rows keep all their columns and get ``broken``.
    """
    spark, quarantine = rows.sparkSession, f"{table}_quarantine"
    judged = with_broken_rules(rows, rules, loaded).persist()  # written to two places
    try:
        for name, folder, part in ((table, "loaded", judged.filter(F.size("broken") == 0).select(*rows.columns)),
                                   (quarantine, "quarantine", judged.filter(F.size("broken") > 0))):
            create_table(spark, name, part.schema, f"{location}/{folder}")
            table_append(part, name)
    finally:
        judged.unpersist()
    return spark.table(table), spark.table(quarantine)
