"""The month-partitioned table: idempotent month replacement, schema evolution, deletes, layout."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthfact.operators import layout, table
from monthfact.plans import loads


@pytest.fixture()
def where(scratch):
    return os.path.join(tempfile.mkdtemp(prefix="table-", dir=scratch), "fact")


def rows(spark, path):
    return sorted(tuple(r) for r in table.read_fact_table(spark, path).select(
        "mes_competencia", "Genero", "nome_municipio", "total_beneficiarios", "valor_total_pago"
    ).collect())


def _file_ranges(path, column):
    out = []
    for f in glob.glob(os.path.join(path, "*", "*.parquet")):
        month = int(os.path.basename(os.path.dirname(f)).split("=")[1])
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        lo = hi = None
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(idx).statistics
            lo = st.min if lo is None else min(lo, st.min)
            hi = st.max if hi is None else max(hi, st.max)
        out.append((month, lo, hi))
    return out


def test_zorder_skips_files_on_each_column(spark, sf001, where):
    history = spark.read.parquet(f"{sf001}/fact_history.parquet").where("Cod_Municipio_Siafi IS NOT NULL")
    laid = layout.zorder_cluster(history, ["Cod_Municipio_Siafi", "Genero"], n_files=96)
    laid.write.partitionBy("mes_competencia").parquet(where)
    assert table.read_fact_table(spark, where).exceptAll(history.select(*table.read_fact_table(spark, where).columns)).count() == 0
    codes = _file_ranges(where, "Cod_Municipio_Siafi")
    genders = _file_ranges(where, "Genero")
    n = len(codes)
    assert n >= 48
    hit_code = sum(lo <= 643 <= hi for _, lo, hi in codes)
    hit_gender = sum(lo <= "Feminino" <= hi for _, lo, hi in genders)
    hit_month = sum(m == 202405 for m, _, _ in codes)
    assert hit_code <= n / 3 and hit_gender <= 0.75 * n and hit_month <= n / 6


def test_compaction_leaves_few_files_per_month(spark, sf001, where):
    history = spark.read.parquet(f"{sf001}/fact_history.parquet")
    history.repartition(48).write.partitionBy("mes_competencia").parquet(where)
    before = {d: len(glob.glob(os.path.join(where, d, "*.parquet"))) for d in os.listdir(where) if d.startswith("mes")}
    assert max(before.values()) > 4
    layout.compact_table(spark, where, rows_per_file=50_000)
    after = {d: len(glob.glob(os.path.join(where, d, "*.parquet"))) for d in os.listdir(where) if d.startswith("mes")}
    assert set(after) == set(before) and max(after.values()) <= 2
    got = table.read_fact_table(spark, where)
    assert got.exceptAll(history.select(*got.columns)).count() == 0
    assert history.select(*got.columns).exceptAll(got).count() == 0


def _every_row(spark, where):
    columns = ["mes_competencia", "Genero", "Cod_Municipio_Siafi", "valor_total_pago", "dt_carga"]
    return sorted(map(str, table.read_fact_table(spark, where).select(columns).collect()))


def _two_loads(spark, sf001, where):
    """A table with a null month and repeats, one load over it, and a second one that also brings a new month."""
    history = spark.read.parquet(f"{sf001}/fact_history.parquet").where("mes_competencia IN (202405, 202406, 202407)")
    start = history.union(history.limit(3).withColumn("mes_competencia", F.lit(None).cast("int")))
    start.write.partitionBy("mes_competencia").parquet(where)
    states = [_every_row(spark, where)]
    table.replace_months(spark, history.where("mes_competencia = 202406").drop("dt_carga").limit(9), where)
    states.append(_every_row(spark, where))
    wrong = history.where("mes_competencia <> 202405").withColumn(
        "mes_competencia", F.when(F.col("mes_competencia") == 202407, 202501).otherwise(F.col("mes_competencia")))
    assert table.replace_months(spark, wrong, where) == [202406, 202501]
    return states


def test_loads_are_undone_one_by_one(spark, sf001, where):
    start, first = _two_loads(spark, sf001, where)
    assert table.undo_last_load(spark, where) == [202406, 202501]
    assert _every_row(spark, where) == first
    layout.compact_table(spark, where)
    assert table.undo_last_load(spark, where) == [202406]
    assert _every_row(spark, where) == start
    with pytest.raises(table.NothingToUndoError):
        table.undo_last_load(spark, where)
    assert _every_row(spark, where) == start


@pytest.mark.parametrize("stopped_at", ["_swap_months", "_drop_months"])
@pytest.mark.parametrize("next_step", ["undo", "load"])
def test_an_undo_stopped_half_way_is_finished(spark, sf001, where, monkeypatch, stopped_at, next_step):
    _, first = _two_loads(spark, sf001, where)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(table, stopped_at, stop)
        with pytest.raises(InterruptedError):
            table.undo_last_load(spark, where)
    if next_step == "undo":
        assert table.undo_last_load(spark, where) == [202406, 202501]
    else:
        table.replace_months(spark, table.read_fact_table(spark, where).where("mes_competencia = 202405"), where)
    assert _every_row(spark, where) == first


def test_a_replaced_table_keeps_no_other_month(spark, sf001, where):
    history = spark.read.parquet(f"{sf001}/fact_history.parquet")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        history.withColumn("mes_competencia", F.when(F.col("Genero") == "Feminino", F.col("mes_competencia"))).write.partitionBy(
            "mes_competencia").parquet(where)
        table.replace_table(spark, history.where("mes_competencia = 202406").drop("dt_carga"), where)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert {r[0] for r in table.read_fact_table(spark, where).select("mes_competencia").distinct().collect()} == {202406}
    assert "dt_carga" not in table.read_fact_table(spark, where).columns
