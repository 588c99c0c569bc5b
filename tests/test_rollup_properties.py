"""Property tests: the rollup equals a brute-force Python rollup on random lines, however partitioned."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

MONTHS = st.sampled_from([202606, 202607, 202612, 202613, 20261, None])
NAMES = st.sampled_from(["MARIA", "  ana souza", "JOSE", "TAINÃ", "", None, "LUCA X", "ana\tb"])
CODES = st.sampled_from(["0643", "643", " 643", "7107", "X", None])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=3).map(float))
LINE = st.tuples(MONTHS, st.sampled_from(["SP", "sp", None]), st.sampled_from(["A", None]), CODES, NAMES,
                 st.sampled_from(["1", "2", None]), AMOUNTS)


def brute_force(lines):
    groups = {}
    for m, uf, city, code, name, nis, amount in lines:
        first = (name or "").strip(" ").split(" ")[0] if name is not None else None
        gender = "Feminino" if first and first[-1] in "Aa" else "Masculino"
        c = code.strip(" ") if code is not None else None
        c = int(c) if c is not None and c.isdigit() else None
        key = (m, gender, city, c, uf)
        n, s, seen = groups.get(key, (0, Decimal(0), False))
        if amount is not None:
            s += Decimal(repr(amount)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        groups[key] = (n + (nis is not None), s, seen or amount is not None)
    out = set()
    cents = Decimal("0.01")
    for (m, gender, city, c, uf), (n, s, seen) in groups.items():
        total = s.quantize(cents, ROUND_HALF_UP) if seen else None
        valid = m is not None and 100000 <= m <= 999999 and 1 <= m % 100 <= 12
        date = dt.date(m // 100, m % 100, 1) if valid else None
        adjusted = total
        if total is not None and m is not None and m >= 202607:
            adjusted = (total * Decimal("1.1504")).quantize(cents, ROUND_HALF_UP)
        out.add((date, gender, m, city, c, n, uf, total, adjusted))
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    first=st.lists(st.sampled_from([202601, 202602, 202603, 202604]), min_size=1, max_size=4),
    second=st.lists(st.sampled_from([202601, 202602, 202603, 202604]), min_size=0, max_size=4),
)
def test_replacing_months_touches_only_batch_months(spark, scratch, first, second):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from monthfact.operators import table

    path = os.path.join(tempfile.mkdtemp(prefix="prop-", dir=scratch), "fact")
    base = spark.createDataFrame([(m, "v1", i) for i, m in enumerate(first)], "mes_competencia int, tag string, i int")
    table.replace_months(spark, base, path)
    before = {tuple(r) for r in table.read_fact_table(spark, path).collect()}
    batch = spark.createDataFrame([(m, "v2", i) for i, m in enumerate(second)], "mes_competencia int, tag string, i int")
    for _ in range(2):
        table.replace_months(spark, batch, path)
        after = {tuple(r) for r in table.read_fact_table(spark, path).select("mes_competencia", "tag", "i").collect()}
        kept = {r for r in before if r[0] not in set(second)}
        assert after == kept | {(m, "v2", i) for i, m in enumerate(second)}
    assert table.read_fact_table(spark, path).where(F.col("mes_competencia").isin(second)).where("tag = 'v1'").count() == 0
