"""The month-partitioned fact table: read, create, append, replace months, delete months.

The table is a Parquet folder partitioned by `mes_competencia`, so a month is
one directory: filters on the month prune directories, and a month can be
replaced or removed without touching any other month.

Months are replaced in three steps. Their new rows are written to a staged
folder on shared storage, a journal entry in the table's `_loads` folder names
that folder and the months, and Spark's dynamic partition overwrite then swaps
the month directories. A swap that stops half-way loses nothing: every writer
first finishes the swaps that the journal lists as unfinished, from their staged
folders. A load also keeps the rows that it replaces, so that it can be undone; an undo that stops
half-way is finished in the same way. Months are removed with a static-partition `INSERT OVERWRITE` of an empty query, which makes
Spark delete that month's stored files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthfact.functions import valid_month
from monthfact.operators.conform import align_to_schema
from monthfact.schema import FACT_COLUMNS, FACT_SCHEMA, MONTH
from monthfact.sources.tables import fresh_location


NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # names the directory of rows without a month


class InvalidMonthError(ValueError):
    """A batch holds a null or invalid month and cannot be loaded."""


class NothingToUndoError(ValueError):
    """The table's journal names no load that could be undone."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def write_once(rows: DataFrame, folder: str) -> None:
    """Write the rows to a folder that appears whole or not at all; one that is there already stays as it is."""
    spark = rows.sparkSession
    if path_exists(spark, folder):
        return
    parent, _, name = folder.rpartition("/")
    attempt = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"  # readers skip names that start with '_'
    rows.write.parquet(attempt)
    fs, source = _hadoop_path(spark, attempt)
    if not fs.rename(source, _hadoop_path(spark, folder)[1]):
        raise OSError(f"could not move {attempt} to {folder}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one month directory."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith(f"{MONTH}=") for s in fs.listStatus(p))


def _journal_dir(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_loads"


def write_journal(spark: SparkSession, table_path: str, run: str, state: str, payload: dict) -> None:
    """Record the `state` ('started' or 'done') of a change to the table in its `_loads` folder.

    The folder name starts with '_', so Spark never reads it as table data.
    """
    fs, p = _hadoop_path(spark, f"{_journal_dir(table_path)}/{run}.{state}.json")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(payload).encode("utf-8")))
    finally:
        out.close()


def _journal_states(spark: SparkSession, table_path: str) -> dict[str, set[str]]:
    """The states that every change in the journal has reached, by the names of its files alone."""
    fs, p = _hadoop_path(spark, _journal_dir(table_path))
    states = {}
    if fs.exists(p):
        for st in fs.listStatus(p):
            run, _, state = st.getPath().getName().removesuffix(".json").partition(".")
            states.setdefault(run, set()).add(state)
    return states


def _journal(
    spark: SparkSession, table_path: str, wanted: Callable[[set[str]], bool] = lambda states: True
) -> list[dict]:
    """The changes whose states are wanted, oldest first: what was recorded at the start, and in `states` how far it came.

    Only their files are read, so that a journal of many finished changes costs no more than its listing.
    """
    fs, p = _hadoop_path(spark, _journal_dir(table_path))
    entries = []
    for run, states in _journal_states(spark, table_path).items():
        if "started" not in states or not wanted(states):
            continue
        _, file = _hadoop_path(spark, f"{_journal_dir(table_path)}/{run}.started.json")
        stream = fs.open(file)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        entry = json.loads(text)
        at = fs.getFileStatus(file).getModificationTime()
        entries.append((entry.get("number", 0), at, run, entry | {"states": states}))
    return [entry for *_, entry in sorted(entries, key=lambda e: e[:3])]


def _next_number(spark: SparkSession, table_path: str) -> int:
    """One more than the highest number in the journal; names begin with it, except those of older entries."""
    heads = [run.partition("-") for run in _journal_states(spark, table_path)]
    numbers = [int(head) for head, dash, _ in heads if dash and head.isdigit()]
    return max(numbers or [e.get("number", 0) for e in _journal(spark, table_path)], default=0) + 1


def unfinished_loads(spark: SparkSession, table_path: str) -> list[dict]:
    """Earlier changes of this table that started but never recorded their end, oldest first."""
    return _journal(spark, table_path, lambda states: "done" not in states)


def finish_swaps(spark: SparkSession, table_path: str) -> list[int]:
    """Carry out the swaps and undos that stopped half-way, from their kept rows; returns the swaps' months."""
    months = []
    for entry in _journal(spark, table_path, lambda s: "done" not in s or ("undoing" in s and "undone" not in s)):
        if "done" not in entry["states"] and "stage" in entry:
            _carry_out(spark, table_path, entry)
            months += entry["months"]
        if "undoing" in entry["states"] and "undone" not in entry["states"]:
            _restore(spark, table_path, entry)
    return months


def _carry_out(spark: SparkSession, path: str, entry: dict, max_records_per_file: int | None = None,
               layout: Callable[[DataFrame], DataFrame] | None = None, staged: DataFrame | None = None) -> None:
    """Swap the staged months of a journal entry in and record the end."""
    staged = staged or spark.read.parquet(entry["stage"])
    rows = conform_to_table(staged, T.StructType.fromJson(entry["schema"]))
    _swap_months(layout(rows) if layout else rows.repartition(MONTH), path, max_records_per_file)
    if entry.get("whole"):
        _drop_months(spark, path, _stored_months(spark, path) - set(entry["months"]))
    write_journal(spark, path, entry["run"], "done", {"run": entry["run"]})


def _restore(spark: SparkSession, path: str, entry: dict) -> None:
    """Put the rows that a load replaced back, remove the months that it brought, and record the end."""
    back = set()
    if entry["replaced"]:
        rows = spark.read.parquet(entry["replaced"])
        back = {r[0] for r in rows.select(MONTH).distinct().collect()}
        if back:
            _swap_months(rows.repartition(MONTH), path)
    _drop_months(spark, path, set(entry["months"]) - back)
    write_journal(spark, path, entry["run"], "undone", {"run": entry["run"]})


def undo_last_load(spark: SparkSession, path: str) -> list[int]:
    """Give the months of the last load back the rows they had before it; returns these months.

    The loads before it can be undone next, one by one. Raises NothingToUndoError when none is left. Months that only
    this load brought are removed; changes made to its months since are lost with it.
    """
    stopped = [e for e in _journal(spark, path) if "undoing" in e["states"] and "undone" not in e["states"]]
    finish_swaps(spark, path)
    if stopped:
        return stopped[-1]["months"]
    load = _last_load(spark, path)
    if load is None:
        raise NothingToUndoError(f"no load of {path} is left to undo")
    write_journal(spark, path, load["run"], "undoing", {"run": load["run"]})
    _restore(spark, path, load)
    return load["months"]


def _last_load(spark: SparkSession, path: str) -> dict | None:
    """The journal entry of the newest load that was not undone."""
    loads = [e for e in _journal(spark, path) if "replaced" in e and "undone" not in e["states"]]
    return loads[-1] if loads else None


def last_load_sides(spark: SparkSession, path: str) -> tuple[int, DataFrame, DataFrame] | None:
    """The number of the last load, the rows that it replaced, and the rows of its months now; None without a load."""
    load = _last_load(spark, path)
    if load is None:
        return None
    after = read_fact_table(spark, path).where(F.col(MONTH).isin(load["months"]))
    before = spark.read.parquet(load["replaced"]) if load["replaced"] else after.where(F.lit(False))
    return load["number"], before, after


def canonical_order(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """The nine fact columns first, then `extra` in the given order, then any other columns."""
    extra = [c for c in extra if c in df.columns]
    head = [c for c in FACT_COLUMNS if c in df.columns] + extra
    return df.select(*head, *[c for c in df.columns if c not in head])


def read_fact_table(spark: SparkSession, path: str, extra: Iterable[str] = ()) -> DataFrame:
    """Read the table with every column ever added (null where older files lack it), canonical order."""
    return canonical_order(spark.read.option("mergeSchema", "true").parquet(path), extra)


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    return read_fact_table(spark, path).schema


def conform_to_table(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Batch aligned to the table's spelling and types, with table columns it lacks added as typed nulls.

    Writing the full table schema into every new file keeps a column such as a
    load timestamp in the table even after every older file has been replaced.
    """
    aligned = align_to_schema(batch, schema)
    present = {c.lower() for c in aligned.columns}
    missing = [f for f in schema.fields if f.name.lower() not in present]
    return aligned.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def month_counts(batch: DataFrame) -> dict[int, int]:
    """Rows per month of the batch, checked: raises InvalidMonthError on a null or invalid month.

    Only the distinct months (a few dozen values) and their counts reach the driver.
    """
    rows = (
        batch.groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(MONTH, "n", valid_month(MONTH).alias("ok"))
        .collect()
    )
    bad = [r[MONTH] for r in rows if not r["ok"]]
    if bad:
        raise InvalidMonthError(f"batch holds null or invalid months: {bad}")
    return {r[MONTH]: r["n"] for r in sorted(rows, key=lambda r: r[MONTH])}


def batch_months(batch: DataFrame) -> list[int]:
    """The batch's months, checked: raises InvalidMonthError on a null or invalid month."""
    return list(month_counts(batch))


def create_table(batch: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """First load: write the batch as a new month-partitioned table; fails if one is already there."""
    writer = batch.write.mode("errorifexists").partitionBy(MONTH)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def append_evolving(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Append rows; batch columns take the table's spelling and types, new columns extend the table.

    Columns the batch lacks read as null in its rows, and the new columns read
    as null in older rows, because the table is always read with schema merging.
    """
    finish_swaps(spark, path)
    if table_exists(spark, path):
        batch = conform_to_table(batch, table_schema(spark, path))
    batch.write.mode("append").partitionBy(MONTH).parquet(path)


def _swap_months(rows: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Dynamic partition overwrite: months present in the rows are replaced whole, others untouched."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def overwrite_months(
    batch: DataFrame,
    path: str,
    max_records_per_file: int | None = None,
    layout: Callable[[DataFrame], DataFrame] | None = None,
    months: list[int | None] | None = None,
) -> None:
    """Replace the months present in the batch whole, so that a stop at any point loses no month.

    The batch may be computed from the table itself. `layout` arranges the
    staged rows into the files of the table. A caller that knows the batch's `months` saves looking for them.
    """
    spark = batch.sparkSession
    stage = stage_rows(batch, "months")
    staged = spark.read.schema(batch.schema).parquet(stage)
    if months is None:
        months = [r[0] for r in staged.select(MONTH).distinct().collect()]
    if months:
        _swap_in(spark, stage, staged, path, months, batch.schema, max_records_per_file, layout)


def stage_rows(batch: DataFrame, name: str) -> str:
    """Write the batch to a new folder on shared storage; returns the folder."""
    stage = fresh_location(batch.sparkSession, name)
    batch.write.parquet(stage)
    return stage


def _swap_in(spark, stage, staged, path, months, schema, max_records_per_file=None, layout=None, **recorded) -> None:
    """Record a swap of staged months in the journal and carry it out."""
    number = _next_number(spark, path)
    entry = {"run": f"{number:08d}-{uuid.uuid4().hex[:16]}", "number": number, "months": months, "stage": stage,
             "schema": json.loads(schema.json()), **recorded}
    write_journal(spark, path, entry["run"], "started", entry)
    _carry_out(spark, path, entry, max_records_per_file, layout, staged)


def replace_months(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    max_records_per_file: int | None = None,
    layout: Callable[[DataFrame, int], DataFrame] | None = None,
) -> list[int]:
    """Idempotent load: each month in the batch replaces that month whole; other months stay as they are.

    The batch is written once, to the shared folder. Its months are validated there before the table changes (a null or
    invalid month raises and leaves the table unchanged); an empty batch is a no-op. When no
    table exists yet the batch creates it (files other than month directories,
    such as a load journal, are left alone). The rows that are replaced are kept beside the
    staged ones, for `undo_last_load`. `layout` takes the staged rows and their number. Returns the loaded months.
    """
    stage = stage_rows(batch, "months")
    staged = spark.read.parquet(stage)
    counts = month_counts(staged)
    months = list(counts)
    if not months:
        return []
    finish_swaps(spark, path)
    schema, replaced = staged.schema, None
    if table_exists(spark, path):
        current = read_fact_table(spark, path)
        schema = current.schema
        replaced = stage_rows(current.where(F.col(MONTH).isin(months)), "replaced")
    rows = sum(counts.values())
    _swap_in(spark, stage, staged, path, months, schema, max_records_per_file,
             (lambda df: layout(df, rows)) if layout else None, replaced=replaced)
    return months


def replace_table(
    spark: SparkSession, batch: DataFrame, path: str, max_records_per_file: int | None = None,
    layout: Callable[[DataFrame, int], DataFrame] | None = None,
) -> list[int]:
    """Make the batch the table's full contents: its months are swapped in, all other months are removed.

    A stop half-way is finished by the next writer, whatever the session's overwrite mode is.
    """
    stage = stage_rows(batch, "table")
    staged = spark.read.parquet(stage)
    counts = month_counts(staged)
    rows = sum(counts.values())
    if counts:
        _swap_in(spark, stage, staged, path, list(counts), staged.schema, max_records_per_file,
                 (lambda df: layout(df, rows)) if layout else None, whole=True)
    elif table_exists(spark, path):
        _drop_months(spark, path, _stored_months(spark, path))
    return list(counts)


def _stored_months(spark: SparkSession, path: str) -> set[int | None]:
    """The months that have a directory, None for rows without a month."""
    fs, p = _hadoop_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    values = [n.partition("=")[2] for n in names if n.startswith(f"{MONTH}=")]
    return {int(v) if v.lstrip("-").isdigit() else None for v in values}


def delete_months(spark: SparkSession, path: str, months: Iterable[int]) -> None:
    """Remove every row of the given months, deleting their stored files; absent months change nothing."""
    finish_swaps(spark, path)
    _drop_months(spark, path, {int(m) for m in months})


def _drop_months(spark: SparkSession, path: str, months: set[int | None]) -> None:
    """Remove months (None: the rows without one).

    The table folder is registered under a temporary catalog name and each month
    is overwritten through a static partition with an empty query, which Spark
    implements by deleting the month's directory. Dropping the registration leaves the files alone.
    """
    if not months or not table_exists(spark, path):
        return
    schema = table_schema(spark, path)
    name = f"monthfact_delete_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != MONTH]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{MONTH}` STRING) USING parquet "
        f"PARTITIONED BY (`{MONTH}`) LOCATION '{location}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for m in sorted(months, key=str):
            value = NO_MONTH if m is None else m
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{MONTH}` = '{value}') SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedupe_months(spark: SparkSession, path: str) -> list[int]:
    """Repair months holding repeated rows: keep one copy of each distinct row, rewrite only those months.

    Rows sharing the grain key but differing in any value are all kept. Returns
    the rewritten months.
    """
    from monthfact.operators.quality import months_with_repeats

    finish_swaps(spark, path)
    current = read_fact_table(spark, path)
    months = [r[MONTH] for r in months_with_repeats(current).collect()]
    if not months:
        return []
    valid = [m for m in months if m is not None]
    touched = F.col(MONTH).isin(valid) if valid else F.lit(False)
    if None in months:
        touched = touched | F.col(MONTH).isNull()
    overwrite_months(current.where(touched).distinct(), path)
    return sorted(months, key=lambda m: (m is None, m))


def named_table_location(spark: SparkSession, name: str, schema: T.StructType = FACT_SCHEMA) -> str:
    """The folder of a catalog table partitioned by month, which is created empty when it doesn't exist."""
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], schema).write.partitionBy(MONTH).format("parquet").saveAsTable(name)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return described.first()["data_type"]


def register_months(spark: SparkSession, name: str) -> None:
    """Make months written to a named table's folder known to the catalog."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def replace_months_in_named_table(spark: SparkSession, batch: DataFrame, name: str) -> list[int]:
    """Month replacement for a catalog table partitioned by month (created on first load), journalled in its folder."""
    months = replace_months(spark, batch, named_table_location(spark, name, batch.schema))
    register_months(spark, name)
    return months
