"""Command line: run the monthly jobs with spark-submit or python -m monthfact.

    python -m monthfact load --landing /lake --table /lake/Tables/fato_mensal [--per-month] [--quarantine]
    python -m monthfact load --landing /lake --name facts.fato_mensal
    python -m monthfact undo --table /lake/Tables/fato_mensal
    python -m monthfact prepare --landing /lake --out /lake/Files/novos_meses
    python -m monthfact compact --table /lake/Tables/fato_mensal [--months 202611 202612]

`--landing` is the folder holding `Files/`; raw payment files are read from `Files/detalhado/`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from monthfact.operators import layout
from monthfact.operators.table import InvalidMonthError, undo_last_load
from monthfact.plans import loads
from monthfact.sources.landing import FolderLanding, discover_files, raw_candidates, with_file_month


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="monthfact", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the landing area into the fact table and print control totals")
    load.add_argument("--landing", required=True)
    target = load.add_mutually_exclusive_group(required=True)
    target.add_argument("--table", help="the table's folder")
    target.add_argument("--name", help="the table's name in the catalog; the first load creates it")
    load.add_argument("--per-month", action="store_true", help="choose and refuse files month by month")
    load.add_argument("--quarantine", action="store_true", help="set aside lines with invalid months")
    undo = sub.add_parser("undo", help="take the last load back")
    undo.add_argument("--table", required=True)
    prepare = sub.add_parser("prepare", help="pre-aggregate one raw month into one slice")
    prepare.add_argument("--landing", required=True)
    prepare.add_argument("--out", required=True)
    prepare.add_argument("--month", type=int, help="a month to prepare again; the newest one by default")
    compact = sub.add_parser("compact", help="compact and Z-order the table (or some months)")
    compact.add_argument("--table", required=True)
    compact.add_argument("--months", type=int, nargs="*")
    args = parser.parse_args(argv)

    owned = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"monthfact-{args.command}").getOrCreate()
    if args.command == "load":
        try:
            run = loads.load_into_named_table if args.name else loads.load_increment
            result = run(spark, FolderLanding(spark, args.landing), args.name or args.table, per_month=args.per_month,
                         quarantine=args.quarantine)
        except InvalidMonthError as err:
            if owned:
                spark.stop()
            raise SystemExit(f"load refused, table unchanged: {err} (use --quarantine to set such lines aside)")
        print(f"months replaced: {result.months}")
        if result.control_totals is not None:
            result.control_totals.show(len(result.months) or 1, truncate=False)
        if result.refused:
            print(f"months refused for lines with invalid months: {result.refused}")
        if result.quarantine:
            print(f"set-aside lines: {result.quarantine}")
    elif args.command == "undo":
        print(f"months as before the last load: {undo_last_load(spark, args.table)}")
    elif args.command == "prepare":
        landing = FolderLanding(spark, args.landing)
        manifest = discover_files(landing.manifest())
        # Only the files of the wanted month are opened.
        dated = with_file_month(raw_candidates(manifest))
        month = args.month or dated.agg(F.max("file_month")).first()[0]
        month, path = loads.prepare_month(
            spark, manifest, landing.lines(dated.where(F.col("file_month") == month)), args.out, month=month)
        print(f"slice for {month}: {path}")
    elif args.command == "compact":
        layout.compact_table(spark, args.table, months=args.months, cluster=["Cod_Municipio_Siafi", "Genero"])
        print("compacted")
    if owned:
        spark.stop()


if __name__ == "__main__":
    main()
