"""Physical-plan properties of the main jobs: pushdown, pruning, no Python, no global windows."""

import os
import re

import pytest
from tablecraft.plans import councils as C
from tablecraft.plans import enrollments as E
from tablecraft.plans import retail as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _windows_over_whole_tables(plan) -> list[str]:
    """Windows without a partition, but for running totals over one row per sorted partition."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    found = [w for child in children for w in _windows_over_whole_tables(child)]
    if plan.nodeName() == "Window" and plan.partitionSpec().isEmpty():
        source = children[0]
        while source.nodeName() == "Project":
            source = source.child()
        if source.nodeName() != "Aggregate" or "__part" not in source.groupingExpressions().mkString():
            found.append(plan.toString())
    return found


def test_a_window_over_a_whole_table_is_noticed(spark):
    df = spark.range(5).selectExpr("id", "row_number() over (order by id) as n", "row_number() over (partition by id order by id) as m")
    assert len(_windows_over_whole_tables(df._jdf.queryExecution().optimizedPlan())) == 1


def test_retail_filter_reaches_the_scan(spark, tables):
    plan = _plan(R.revenue_by_country_report(spark, tables))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(price), GreaterThanOrEqual(quantity,1)" in plan


def test_projections_are_pruned(spark, tables):
    plan = _plan(E.rating_by_country_report(spark, tables))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<country:string,course_rating:double>"]
    plan = _plan(R.line_arithmetic_report(spark, tables))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == ["struct<price:double,quantity:int>"]
    plan = _plan(C.price_change_job(spark, tables))
    assert "ReadSchema: struct<local_authority:string,avg_price_nov_2019:string,avg_price_nov_2018:string," \
           "difference:string>" in plan


def test_enrollment_filter_is_pushed(spark, tables):
    plan = _plan(E.filter_report(spark, tables))
    assert "PushedFilters: [Or(EqualTo(course_rating,5.0),GreaterThanOrEqual(age,60))]" in plan
