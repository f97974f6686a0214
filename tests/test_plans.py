"""Plan shape: the SQL-checked results stay in the JVM and never window over one partition."""

import re

import pytest

from orderlens import entrypoints, oracle

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", sorted(oracle.queries()))
def test_no_python_and_no_single_partition_window(spark, sf0001, name):
    df = getattr(entrypoints, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    # A window without a partition spec pulls every row into one task.
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan), plan


def test_fact_orders_reads_only_needed_columns(spark, sf0001):
    df = entrypoints.funnel_stage_counts(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    payments_scan = [line for line in plan.splitlines() if "order_payments.parquet" in line]
    # Funnel counts do not use payment totals, so the payment scan is pruned away.
    assert payments_scan == []
