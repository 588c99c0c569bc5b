"""Physical plans: built-in expressions only, pruned scans, partial aggregation, partition pruning."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from monthfact.operators import table
from monthfact.operators.rollup import filter_months
from monthfact.plans import facts, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_plan_is_jvm_only_pruned_and_partially_aggregated(spark, sf001):
    plan = _plan(facts.payments_rollup(spark, sf001))
    assert "EvalPython" not in plan
    assert "partial_sum" in plan and "partial_count" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "cpf_favorecido" not in scan and "arquivo_origem" not in scan and "mes_referencia" not in scan


def test_dimension_join_is_broadcast(spark, sf001):
    plan = _plan(reports.region_month_totals(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_month_filter_prunes_partitions(spark, sf001, scratch):
    path = os.path.join(tempfile.mkdtemp(prefix="plan-", dir=scratch), "fact")
    spark.read.parquet(f"{sf001}/fact_history.parquet").write.partitionBy("mes_competencia").parquet(path)
    df = filter_months(table.read_fact_table(spark, path), [202406, 202412])
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "mes_competencia" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert df.select(F.countDistinct("mes_competencia")).first()[0] == 2
