"""Physical plans stay on the JVM, never pair all rows, and read only needed columns."""

from __future__ import annotations

import re

import pytest

from marketlake.plans import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket(text: str, start: int) -> int:
    """Index just past the bracket group opening at ``text[start]``."""
    depth = 0
    for i in range(start, len(text)):
        if text[i] in "[(":
            depth += 1
        elif text[i] in "])":
            depth -= 1
            if depth == 0:
                return i + 1
    raise ValueError("unbalanced plan text")


def window_partition_specs(plan: str) -> list[str]:
    """The partition list of every ``Window [exprs], [partition], [order]`` node."""
    specs = []
    for m in re.finditer(r"Window \[", plan):
        end = _bracket(plan, m.end() - 1)
        assert plan[end:end + 3] == ", [", plan[m.start():end + 10]
        specs.append(plan[end + 3:_bracket(plan, end + 2) - 1])
    return specs


@pytest.mark.parametrize("name", sorted(reports.__all__))
def test_plan_shape(spark, sf0001, name):
    df = getattr(reports, name)(spark, sf0001)
    plan = plan_text(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    for spec in window_partition_specs(plan):
        assert spec.strip(), f"{name} has a window without partitioning"


def test_window_specs_are_found(spark, sf0001):
    for name in ("lake_repeat_customers", "serving_daily_customer", "snapshot_daily_customer"):
        specs = window_partition_specs(plan_text(getattr(reports, name)(spark, sf0001)))
        assert specs and all(s.startswith("customer_id") for s in specs), (name, specs)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(reports.lake_daily_reviews(spark, sf0001))
    (schema,) = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schema == "struct<review_score:string,review_creation_date:string>"


@pytest.fixture
def large_input_settings(spark):
    """Plan as if every input were too large to broadcast, without run-time re-planning."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(reports.__all__))
def test_plans_without_broadcasts_stay_equi_joins(spark, sf0001, large_input_settings, name):
    plan = plan_text(getattr(reports, name)(spark, sf0001))
    for op in ("BroadcastNestedLoopJoin", "CartesianProduct", "BroadcastHashJoin"):
        assert op not in plan, f"{name} plans {op} without broadcasts"
