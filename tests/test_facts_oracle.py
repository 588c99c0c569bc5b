"""Fact-building jobs agree with independent DuckDB statements on the generated tables."""

from __future__ import annotations

import pytest

from monthfact.plans import facts
from oracle import assert_same_rows

CASES = [
    (facts.payments_rollup, facts.PAYMENTS_ROLLUP_SQL),
    (facts.month_starts, facts.MONTH_STARTS_SQL),
    (facts.name_genders, facts.NAME_GENDERS_SQL),
    (facts.adjusted_totals, facts.ADJUSTED_TOTALS_SQL),
    (facts.slice_months, facts.SLICE_MONTHS_SQL),
    (facts.typed_payments, facts.TYPED_PAYMENTS_SQL),
    (facts.typed_legacy_payments, facts.TYPED_LEGACY_PAYMENTS_SQL),
    (facts.both_layouts, facts.BOTH_LAYOUTS_SQL),
    (facts.rollup_both_layouts, facts.ROLLUP_BOTH_LAYOUTS_SQL),
    (facts.conformed_slices, facts.CONFORMED_SLICES_SQL),
    (facts.facts_from_every_source, facts.FACTS_FROM_EVERY_SOURCE_SQL),
    (facts.history_months, facts.HISTORY_MONTHS_SQL),
    (facts.slices_aligned_to_table, facts.SLICES_ALIGNED_TO_TABLE_SQL),
    (facts.history_table, facts.HISTORY_TABLE_SQL),
    (facts.sorted_slices, facts.SORTED_SLICES_SQL),
    (facts.legacy_headers, facts.LEGACY_HEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), sql, base)


def test_control_totals_ordered(spark, sf001):
    n = assert_same_rows(
        facts.history_control_totals(spark, sf001), facts.HISTORY_CONTROL_TOTALS_SQL, sf001, ordered=True
    )
    assert n == 12


def test_preview_in_order(spark, sf001):
    assert assert_same_rows(facts.rollup_preview(spark, sf001), facts.ROLLUP_PREVIEW_SQL, sf001, ordered=True) == 5


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_sorted_slices(spark, request, where):
    base = request.getfixturevalue(where)
    rows = facts.sorted_slices(spark, base).collect()
    keys = [tuple((r[c] is None, r[c] or "") for c in ("uf", "nome_municipio", "Genero")) for r in rows]
    assert keys == sorted(keys)
    assert_same_rows(facts.sorted_slices(spark, base), facts.CONFORMED_SLICES_SQL, base)


def test_legacy_headers(spark, sf001):
    rows = {r.original: (r.normalized, r.final) for r in facts.legacy_headers(spark, sf001).collect()}
    assert rows["mes_referencia"] == ("mes_referencia", "mes_competencia")
    assert rows["codigo_municipio_siafi"] == ("codigo_municipio_siafi", "cod_municipio_siafi")
    assert rows["uf"] == ("uf", "uf")
