"""Reporting jobs agree with independent DuckDB statements on the generated tables."""

from __future__ import annotations

import pytest

from monthfact.plans import reports
from oracle import assert_same_rows

CASES = [
    (reports.state_month_totals, reports.STATE_MONTH_TOTALS_SQL),
    (reports.region_month_totals, reports.REGION_MONTH_TOTALS_SQL),
    (reports.female_share, reports.FEMALE_SHARE_SQL),
    (reports.monthly_change, reports.MONTHLY_CHANGE_SQL),
    (reports.uplift_impact, reports.UPLIFT_IMPACT_SQL),
    (reports.top_paid_municipalities, reports.TOP_PAID_MUNICIPALITIES_SQL),
    (reports.state_rank_of_municipalities, reports.STATE_RANK_SQL),
    (reports.year_to_date, reports.YEAR_TO_DATE_SQL),
    (reports.gender_pivot, reports.GENDER_PIVOT_SQL),
    (reports.state_gender_year_cube, reports.STATE_GENDER_CUBE_SQL),
    (reports.reversals, reports.REVERSALS_SQL),
    (reports.amount_bands, reports.AMOUNT_BANDS_SQL),
    (reports.state_coverage, reports.STATE_COVERAGE_SQL),
    (reports.uplift_effect, reports.UPLIFT_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_report_matches_sql(spark, request, job, sql, where):
    base = request.getfixturevalue(where)
    assert_same_rows(job(spark, base), sql, base)
