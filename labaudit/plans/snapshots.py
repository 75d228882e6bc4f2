"""The raw snapshot log: loading it, and what it tells about the source.

Each daily load appends a whole source table under one ingest stamp. These
jobs load it, rebuild the history of each id, reconcile consecutive loads,
find rows deleted at the source, rows entered late and chunks loaded twice.

A *load* is one distinct ``_ingested_at`` of a table. The number of loads grows
by one per day, so the load list is small; per-id work is partitioned by id,
and an id occurs at most once per load (plus identical copies).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from labaudit.functions.decode import DATETIME_TEXT_FORMAT, datetime_from_text, wall_clock
from labaudit.operators.broadcast import materialize_once

STAMP = "_ingested_at"

STATUS_LOADED = "LOADED"
STATUS_SKIPPED = "SKIPPED"
STATUS_FAILED = "FAILED"


# ---------------------------------------------------------------- loading


def ingest_normalize(df: DataFrame, run_ts: dt.datetime, upper_case: bool = False) -> DataFrame:
    """Stamp every row with ``run_ts``; datetimes become ``YYYY-MM-DD HH:MM:SS`` text.

    Fractions of seconds are cut. Other values are unchanged. ``upper_case``
    renames columns to upper case, for warehouses that expect it.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, DATETIME_TEXT_FORMAT)
        name = f.name.upper() if upper_case else f.name
        cols.append(c.alias(name))
    stamp = STAMP.upper() if upper_case else STAMP
    return df.select(*cols, wall_clock(run_ts).alias(stamp))


def snapshot_append(source: DataFrame, target: str, run_ts: dt.datetime) -> tuple[str, int]:
    """Append one whole source table to its raw log under one stamp.

    An empty source appends nothing and reports ``SKIPPED``. The row count is
    observed while writing, so the source is read once.
    """
    if source.isEmpty():
        return STATUS_SKIPPED, 0
    obs = Observation("rows_loaded")
    stamped = ingest_normalize(source, run_ts).observe(obs, F.count(F.lit(1)).alias("rows"))
    stamped.write.mode("append").parquet(target)
    return STATUS_LOADED, int(obs.get["rows"])


def jdbc_snapshot_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                       column: str | None = None, lower_bound: int | None = None,
                       upper_bound: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a whole operational table over JDBC.

    With ``column`` and bounds the read is split into ``num_partitions``
    range queries, which also caps the concurrent load on the source database.
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def snapshot_ingest(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]],
                    log_root: str, run_ts: dt.datetime) -> DataFrame:
    """Load each source table into ``<log_root>/<table>``; one report row per table.

    A table whose read or write fails is reported ``FAILED``, with the cause in
    the log, and does not stop the others.
    """
    report = []
    for name, read in sources.items():
        try:
            status, rows = snapshot_append(read(), f"{log_root.rstrip('/')}/{name}", run_ts)
        except Exception:  # one table's failure is reported, the others still load
            logging.getLogger(__name__).exception("loading %s failed", name)
            status, rows = STATUS_FAILED, 0
        report.append((name, status, rows))
    return spark.createDataFrame(report, "table string, status string, rows bigint")


def latest_load(df: DataFrame) -> DataFrame:
    """Rows of the table's newest load, without the stamp (a stand-in source table)."""
    newest = df.agg(F.max(STAMP)).scalar()
    return df.where(F.col(STAMP) == newest).drop(STAMP)


# ---------------------------------------------------------------- history


def _value_columns(df: DataFrame, key: str) -> list[str]:
    return [c for c in df.columns if c not in (key, STAMP)]


def _loads(df: DataFrame) -> DataFrame:
    """Distinct loads with their position ``load_no`` (0, 1, ...) in time order.

    One row per daily load; numbering them is a single small window. The list
    is computed once and checkpointed, so the plans that use it several times
    (joins, scalar bounds) read the stamps of the log only once.
    """
    return materialize_once(
        df.select(STAMP).distinct()
        .select(STAMP, (F.row_number().over(Window.orderBy(STAMP)) - 1).alias("load_no")))


def _rows_per_load(df: DataFrame, key: str) -> DataFrame:
    """One row per (id, load) with its values as a struct and its number of copies.

    The log is hash-partitioned by id once; the per-(id, load) aggregate and the
    per-id windows that follow reuse that partitioning without another shuffle.
    Windows ordered by the stamp (see ``_loads_of_id``) reuse the aggregate's sorting too.
    The load list is joined by stamp. It has one row per day of history, but Spark
    estimates it by the size of the log, so it is marked for broadcast: a shuffle by
    stamp would send each load, however large, to one task.
    """
    vals = _value_columns(df, key)
    return (df.repartition(key)
            .groupBy(key, STAMP)
            .agg(F.first(F.struct(*[F.col(c) for c in vals])).alias("_vals"),
                 F.count(F.lit(1)).alias("_copies"))
            .join(F.broadcast(_loads(df)), STAMP))


def _loads_of_id(key: str) -> WindowSpec:
    """The loads of each id in time order."""
    return Window.partitionBy(key).orderBy(STAMP)


def order_history_scd2(ordenes: DataFrame, key: str = "id") -> DataFrame:
    """One row per version of each id: a maximal run of consecutive loads with equal values.

    ``valid_to`` is the load after the run (where the id changed or was
    absent), NULL when the run reaches the newest load.
    """
    vals = _value_columns(ordenes, key)
    loads = _loads(ordenes)
    rows = _rows_per_load(ordenes, key)
    w = _loads_of_id(key)
    prev_no = F.lag("load_no").over(w)
    prev_vals = F.lag("_vals").over(w)
    starts = rows.withColumn(
        "_new", (prev_no.isNull() | (prev_no != F.col("load_no") - 1)
                 | ~prev_vals.eqNullSafe(F.col("_vals"))).cast("int"))
    versioned = starts.withColumn("_version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = (versioned.groupBy(key, "_version")
            .agg(F.min(STAMP).alias("valid_from"), F.max("load_no").alias("_last_no"),
                 F.first("_vals").alias("_vals")))
    next_load = loads.select((F.col("load_no") - 1).alias("_last_no"), F.col(STAMP).alias("valid_to"))
    out = runs.join(F.broadcast(next_load), "_last_no", "left")
    return out.select(key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                      *[F.col("_vals")[c].alias(c) for c in vals])


def snapshot_load_summary(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Per load: rows, ids, and ids new, dropped or changed since the previous load.

    Per-id flags come from one window over the id's loads (new: absent from
    the previous load; changed: present there with other values). Ids that
    continue from the previous load are the ids that are not new, so dropped
    ids are the previous load's ids minus those; that last step runs over one
    row per load.
    """
    rows = _rows_per_load(df, key)
    w = _loads_of_id(key)
    prev_no, prev_vals = F.lag("load_no").over(w), F.lag("_vals").over(w)
    flagged = rows.select(
        "load_no", "_copies",
        (prev_no.isNull() | (prev_no != F.col("load_no") - 1)).alias("_is_new"),
        ((prev_no == F.col("load_no") - 1) & ~prev_vals.eqNullSafe(F.col("_vals"))).alias("_changed"))
    per_load = flagged.groupBy("load_no").agg(
        F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("ids"),
        F.count_if("_is_new").alias("new_ids"), F.count_if("_changed").alias("changed_ids"))
    in_order = Window.orderBy("load_no")
    dropped = F.coalesce(F.lag("ids").over(in_order) - (F.col("ids") - F.col("new_ids")), F.lit(0))
    return (per_load.join(_loads(df), "load_no")
            .select(F.lit(table).alias("table"), F.col(STAMP).alias("loaded_at"), "rows", "ids",
                    "new_ids", dropped.cast("bigint").alias("dropped_ids"), "changed_ids"))


def record_amendments(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Every value of an id that differs from the load just before, as text, with both values.

    Each id is compared with its own previous load in one pass. Ids that either load lacks give
    no rows. NULL equals NULL and differs from every value.
    """
    by_load = _loads_of_id(key)
    pairs = (_rows_per_load(df, key)
             .withColumns({"_old": F.lag("_vals").over(by_load), "_old_no": F.lag("load_no").over(by_load)})
             .where(F.col("_old_no") == F.col("load_no") - 1))
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col("_old")[c].cast("string").alias("old_value"),
                                F.col("_vals")[c].cast("string").alias("new_value")) for c in _value_columns(df, key)])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select(F.lit(table).alias("table"), F.col(key).alias("id"), F.col(STAMP).alias("loaded_at"), F.inline(changed)).select(
        "table", "id", "column", "loaded_at", "old_value", "new_value")


def source_deleted_rows(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Ids present in some load but absent from the newest one, with their last load."""
    newest = df.agg(F.max(STAMP)).scalar()
    return (df.groupBy(key).agg(F.max(STAMP).alias("last_seen"))
            .where(F.col("last_seen") < newest)
            .select(F.lit(table).alias("table"), F.col(key).alias("id"), "last_seen"))


def duplicate_snapshot_rows(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Ids loaded more than once within one load, with the number of copies."""
    return (df.groupBy(key, STAMP).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(table).alias("table"), F.col(key).alias("id"),
                    F.col(STAMP).alias("loaded_at"), "copies"))


def backdated_state_changes(cambios: DataFrame) -> DataFrame:
    """State changes that first appear in a load after a load they should have been in.

    A change's first load is its earliest stamp; it missed every load from its
    recorded time up to that first load. Loads are numbered in time order, so
    the count is the first load's number minus the loads before the recorded
    time. Those come from a calendar of the load period (one row per day,
    with the running count of loads before it) joined on the recorded day, so
    no change is compared with every load.
    """
    loads = _loads(cambios)
    first = (cambios.groupBy("id")
             .agg(F.min(STAMP).alias("first_loaded_at"),
                  F.min_by(F.struct("created_at", "id_orden"), STAMP).alias("_first"))
             .select("id", F.col("_first.id_orden").alias("id_orden"),
                     datetime_from_text(F.col("_first.created_at")).alias("changed_at"),
                     "first_loaded_at")
             .where(F.col("changed_at").isNotNull()))
    first = first.join(loads.select(F.col(STAMP).alias("first_loaded_at"),
                                    F.col("load_no").alias("_first_no")), "first_loaded_at")

    day = F.to_date(STAMP)
    span = loads.agg(F.min(day).alias("lo"), F.max(day).alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi, total = (span.select(c).scalar() for c in ("lo", "hi", "n"))
    per_day = loads.groupBy(day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_n_day"), F.array_sort(F.collect_list(STAMP)).alias("_day_loads"))
    calendar = (span.select(F.explode(F.sequence("lo", "hi")).alias("_day"))
                .join(per_day, "_day", "left")
                .withColumn("_n_day", F.coalesce("_n_day", F.lit(0))))
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = calendar.withColumn("_before_day", F.sum("_n_day").over(running) - F.col("_n_day"))

    keyed = first.withColumn("_day", F.to_date("changed_at")).join(calendar, "_day", "left")
    # The size of a null array differs between the SQL modes, so a day without loads gets an empty one.
    day_loads = F.coalesce("_day_loads", F.array().cast("array<timestamp_ntz>"))
    same_day = F.size(F.filter(day_loads, lambda x: x < F.col("changed_at")))
    before = (F.when(F.col("_day") < lo, F.lit(0))
               .when(F.col("_day") > hi, total)
               .otherwise(F.col("_before_day") + same_day))
    missed = (F.col("_first_no") - before).cast("int")
    return (keyed.select("id", "id_orden", "changed_at", "first_loaded_at", missed.alias("missed_loads"))
            .where(F.col("missed_loads") > 0))


def source_freshness(loads: dict[str, DataFrame], now: dt.datetime,
                     warn_hours: float = 48.0, error_hours: float = 72.0) -> DataFrame:
    """Age of each table's newest load against ``now``: pass, warn or error."""
    parts = []
    now_col = wall_clock(now)
    for name, df in loads.items():
        parts.append(df.agg(F.max(STAMP).alias("max_loaded_at"))
                     .select(F.lit(name).alias("table"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), now_col).cast("double") / F.lit(3600.0)
    return out.select(
        "table", "max_loaded_at", age.alias("age_hours")).select(
        "table", "max_loaded_at", "age_hours",
        F.when(F.col("age_hours") <= warn_hours, "pass")
         .when(F.col("age_hours") <= error_hours, "warn")
         .otherwise("error").alias("status"))
