"""Delivery checks and top-k on small built rows, compared with brute-force Python."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from monthfact.operators import quality as Q
from monthfact.operators.ranking import top_k_per_group

LINE_SCHEMA = (
    "mes_competencia int, mes_referencia int, uf string, cod_municipio_siafi string, nome_municipio string, "
    "cpf_favorecido string, nis_favorecido string, nome_favorecido string, valor_parcela double, "
    "arquivo_origem string"
)

# Made-up lines: file B re-sends all of A (plus one more line), C repeats one line of A twice,
# D holds a line with nulls that also occurs in E.
A = [
    (202601, 202601, "SP", "0643", "X", None, "1", "ANA", 600.0),
    (202601, None, "SP", "0643", "X", "***.1", "2", "JOAO", 650.0),
    (202601, 202601, "SP", "0643", "X", None, "1", "ANA", 600.0),
]
EXTRA = (202601, 202512, "RJ", "7107", "Y", None, "3", "LUCA", 100.0)
NULLS = (None, None, None, None, None, None, None, None, None)


def _rows():
    rows = [r + ("A",) for r in A]
    rows += [r + ("B",) for r in A + [EXTRA]]
    rows += [A[0] + ("C",), A[0] + ("C",), A[1] + ("C",)]
    rows += [NULLS + ("D",), NULLS + ("E",), EXTRA + ("E",)]
    return rows


def test_resent_files_share_a_third_of_their_lines(spark):
    changed = [("F", 6), ("G", 2), ("H", 1)]  # G repeats a third of F, H less
    extra = [(*_rows()[0][:6], f"line {i}", *_rows()[0][7:-1], name) for name, n in changed for i in range(n)]
    extra.append((*extra[0][:1], None, *extra[0][2:-1], "I"))
    rows = _rows() + extra
    got = {tuple(r) for r in Q.resent_files(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    files = {}
    for r in rows:
        files.setdefault(r[-1], Counter())[r[:-1]] += 1
    want = {
        (a, b, sum(ca.values()), sum(cb.values()), sum((ca & cb).values()))
        for a, ca in files.items()
        for b, cb in files.items()
        if a != b and 3 * sum((ca & cb).values()) >= sum(ca.values())
    }
    assert got == want
    assert ("A", "B", 3, 4, 3) in got and ("C", "A", 3, 3, 3) in got and ("D", "E", 1, 2, 1) in got
    assert ("F", "G", 6, 2, 2) in got and not any(r[:2] == ("F", "H") for r in got)


def test_duplicate_lines_count_occurrences_and_files(spark):
    df = spark.createDataFrame(_rows(), LINE_SCHEMA)
    got = {tuple(r)[:-2]: (r.ocorrencias, r.arquivos) for r in Q.duplicate_payment_lines(df).collect()}
    counts, spread = Counter(), {}
    for r in _rows():
        counts[r[:-1]] += 1
        spread.setdefault(r[:-1], set()).add(r[-1])
    want = {k: (n, len(spread[k])) for k, n in counts.items() if n > 1}
    assert got == want


def test_late_and_retroactive_lines(spark):
    rows = [
        (202512, 202512, "SP", "1", "X", None, "1", "A", 10.0, "Files/d/202601/202601_pagamentos.parquet"),
        (202512, 202511, "SP", "1", "X", None, "2", "A", 0.005, "Files/d/202601/202601_pagamentos.parquet"),
        (202601, 202512, "SP", "1", "X", None, "2", "A", 5.0, "Files/d/202601/202601_pagamentos.parquet"),
        (None, 202512, "SP", "1", "X", None, "2", "A", 5.0, "Files/d/202601/202601_pagamentos.parquet"),
        (202512, 202512, "SP", "1", "X", None, "2", "A", 5.0, "Files/d/semmes.parquet"),
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    late = [tuple(r) for r in Q.late_lines(df).collect()]
    assert [(a, m, f, n, str(v)) for a, m, f, n, v in late] == [
        ("Files/d/202601/202601_pagamentos.parquet", 202512, 202601, 2, "10.01")
    ]
    retro = sorted(tuple(r) for r in Q.retroactive_payments(df).collect())
    assert [(m, d, n, p) for m, d, n, p, _ in retro] == [(202512, 1, 1, 1), (202601, 1, 1, 1)]


def test_quarantine_reasons(spark):
    rows = [
        (202613, None, "SP", "1", "X", None, "1", "A", 1.0, "f"),
        (None, None, "SP", "x", "X", None, "1", "A", None, "f"),
        (202601, None, "SP", " 12 ", "X", None, "1", "A", None, "f"),
        (202601, None, "SP", "NAO", "X", None, "1", "A", 1.0, "f"),
        (202601, None, "SP", "12", "X", None, "1", "A", 1.0, "f"),
    ]
    good, bad = Q.split_bad_lines(spark.createDataFrame(rows, LINE_SCHEMA))
    assert [r.motivo for r in bad.collect()] == ["mes", "mes", "valor", "municipio"]
    assert good.count() == 1 and "motivo" not in good.columns


def test_top_k_per_group_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = {(r.g, r.rank): r.id for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 7, spread=8).collect()}
    want = {}
    for g in "abc":
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        want.update({(g, i + 1): r[1] for i, r in enumerate(ranked)})
    assert got == want
