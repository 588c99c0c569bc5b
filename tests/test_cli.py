"""The command line on a small landing folder built by the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from monthfact.__main__ import main
from monthfact.operators import table
from test_loads import CURRENT, _write
from test_rollup_rules import EDGE_LINES


def test_prepare_load_and_compact(spark, scratch, capsys):
    root = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    _write(root, "Files/detalhado/202607_pagamentos.parquet", CURRENT, [r for r in EDGE_LINES if r[0] != 202606])
    _write(root, "Files/detalhado/202606_pagamentos.parquet", CURRENT, [r for r in EDGE_LINES if r[0] == 202606])
    target = os.path.join(root, "Tables", "fato")

    main(["prepare", "--landing", root, "--out", os.path.join(root, "Files", "novos_meses")])
    assert "slice for 202607" in capsys.readouterr().out

    main(["load", "--landing", root, "--table", target])
    out = capsys.readouterr().out
    assert "months replaced: [202607, 202608]" in out
    assert table.read_fact_table(spark, target).count() == 4

    main(["compact", "--table", target, "--months", "202607"])
    assert table.read_fact_table(spark, target).count() == 4


def test_load_refusal_exits_with_message(spark, scratch):
    root = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    # Made-up lines with an invalid month.
    _write(root, "Files/detalhado/202613_pagamentos.parquet", CURRENT, [(202613, "SP", "C", "1", "ANA", "1", 1.0)])
    with pytest.raises(SystemExit, match="load refused"):
        main(["load", "--landing", root, "--table", os.path.join(root, "fato")])
    assert spark.range(1).count() == 1
