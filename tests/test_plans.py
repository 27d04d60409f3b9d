"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from roadlens.catalog import all_queries
from roadlens.plans import analyses, estimates, quality

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if ".plans." in query.__module__
}


@pytest.fixture
def plan_of(spark, setting, capsys, awkward):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(query) -> str:
        query(spark, awkward).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_python_udf_or_unpartitioned_window(plan_of, name):
    plan = plan_of(QUERIES[name])
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    assert not re.search(r"Sort \[.*\n.*Exchange SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(analyses.fatal_no_airbag_makes)
    assert "EqualTo(prsn_injry_sev_id,KILLED)" in plan
    assert "ReadSchema: struct<crash_id:string,veh_make_id:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_orphan_audit_scans_each_table_once_without_joins(plan_of):
    plan = plan_of(quality.orphan_rows_audit)
    assert (plan.count("FileScan"), plan.count("Join")) == (6, 0)


def test_estimates_shuffle_only_hll_sketches(plan_of):
    plan = plan_of(estimates.approx_crashes_by_state)
    assert plan.count("Exchange") == 1 and "partial_hll_sketch_agg" in plan


def test_duplicate_audit_has_no_shuffle_joins(plan_of):
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", plan_of(quality.repeated_rows_audit)
    )
