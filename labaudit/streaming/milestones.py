"""Order milestones kept up to date from a stream of state-change snapshot rows.

Daily loads list every state change again, mostly unchanged. Two keyed states keep a batch's work in
proportion to its own rows, however long the history is:

* per change id, the newest row seen. Only a change that is new, edited or moved to another order
  passes on, and one that moved is also taken from the order that it left;
* per order, its current changes. An order that something happened to passes all of them on.

The pivot of those orders is the one of the nightly job. Each batch appends the new milestone rows to
an upsert log of its own folder, so a replayed batch overwrites what it wrote before. The current table
is the latest row per order; an order left with no changes gets a tombstone. Both states live in the
stream's checkpoint and survive restarts.

The changes of a very busy order pass page by page, so it costs time when it is touched, not memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from labaudit.functions.decode import as_text, datetime_from_text
from labaudit.plans.milestones import MILESTONE_COLUMNS, order_milestones
from labaudit.streaming.common import BATCH_COLUMN, use_rocksdb_state, write_batch

TOMBSTONE = "_deleted"

# What the milestones need of a change, as text. Missing ids are empty: states and their keys hold no NULL.
_CHANGE = "order_entry bigint, order_id string, change_id string, state_id string, user_id string, created_at string"
_MOVE = f"{_CHANGE}, present boolean"
_MOVE_COLUMNS = ["order_entry", "order_id", "change_id", "state_id", "user_id", "created_at", "present"]


# Every access to a state costs a call to the state store, and every group of rows a frame: far more than
# a row. So neighbouring ids share a group: changes of such a range of ids in the first state, orders in
# the second. Ids of changes may have wide gaps.
CHANGE_IDS_PER_ENTRY = 4096
ORDER_IDS_PER_ENTRY = 64

# Changes that one page of the second state takes, which bounds what a task holds of a very busy order.
PAGE_SIZE = 10_000


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return list(zip(*[frame[c].tolist() for c in columns]))


class NewestChange(StatefulProcessor):
    """Per change id: passes on what differs from the newest row known so far."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # JSON object: change id to the time of its newest load and its values there.
        self.newest = handle.getValueState("newest", "rows string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.newest.get()
        known = json.loads(stored[0]) if stored else {}
        newest = {}
        for frame in rows:
            last = frame.sort_values("loaded").drop_duplicates("change_id", keep="last")
            for loaded, *change in _rows(last, ["loaded", *_MOVE_COLUMNS[:-1]]):
                change_id = change[2]
                if change_id not in newest or loaded > newest[change_id][0]:
                    newest[change_id] = [loaded, change]
        later = {c: row for c, row in newest.items() if c not in known or row[0] > known[c][0]}
        if later:
            self.newest.update((json.dumps(known | later),))
        moves = []
        for change_id, (_, change) in later.items():
            before = known[change_id][1] if change_id in known else change
            if change_id in known and before == change:
                continue
            if before[1] != change[1]:
                moves.append((*before[:3], None, None, None, False))
            moves.append((*change, True))
        yield pd.DataFrame(moves, columns=_MOVE_COLUMNS)

    def close(self) -> None:
        pass


class ChangesOfOrder(StatefulProcessor):
    """Per order: applies the moves, then passes on all current changes, or one absent row without any."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # Each page is a JSON list of changes.
        self.pages = handle.getMapState("pages", "page int", "changes string")

    def _stored(self) -> Iterator[tuple[int, list]]:
        for (page,), (changes,) in self.pages.iterator():
            yield page, json.loads(changes)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # A batch moves each change at most once into or out of an order, so the moves need no order.
        touched, left = set(), set()
        for frame in rows:
            moves = _rows(frame, _MOVE_COLUMNS)
            moved = {(order_id, change_id) for _, order_id, change_id, *_ in moves}
            touched |= {order_id for order_id, _ in moved}
            fresh = [change for *change, present in moves if present]
            rewritten, last = {}, -1
            for page, changes in self._stored():
                last = max(last, page)
                kept = [c for c in changes if (c[1], c[2]) not in moved]
                if len(kept) + len(fresh) <= PAGE_SIZE:
                    kept, fresh = kept + fresh, []
                if kept != changes:
                    rewritten[page] = kept
            if fresh:
                rewritten[last + 1] = fresh
            for page, changes in rewritten.items():
                self.pages.updateValue((page,), (json.dumps(changes),))
        for _, changes in self._stored():
            current = [(*change, True) for change in changes if change[1] in touched]
            left |= {change[1] for change in current}
            yield pd.DataFrame(current, columns=_MOVE_COLUMNS)
        yield pd.DataFrame([(key[0], order_id, None, None, None, None, False) for order_id in touched - left], columns=_MOVE_COLUMNS)

    def close(self) -> None:
        pass


def changes_of_touched_orders(changes_stream: DataFrame) -> DataFrame:
    """The stream of all current changes of each order that a batch touches."""
    held = lambda name: F.coalesce(as_text(name), F.lit(""))
    entry = lambda name, size: F.coalesce(F.floor(F.col(name) / size), F.lit(-1)).cast("bigint")
    rows = changes_stream.select(
        entry("id", CHANGE_IDS_PER_ENTRY).alias("change_entry"),
        F.coalesce(F.unix_micros(F.col("_ingested_at").cast("timestamp")), F.lit(-1)).alias("loaded"),
        entry("id_orden", ORDER_IDS_PER_ENTRY).alias("order_entry"), held("id_orden").alias("order_id"), held("id").alias("change_id"),
        as_text("id_estado").alias("state_id"), as_text("id_usuario").alias("user_id"), "created_at")
    moves = rows.groupBy("change_entry").transformWithStateInPandas(NewestChange(), _MOVE, "Append", "None")
    return moves.groupBy("order_entry").transformWithStateInPandas(ChangesOfOrder(), _MOVE, "Append", "None")


def current_milestones(spark, table: str) -> DataFrame:
    """The milestone table: the newest row per order, without deleted orders."""
    log = spark.read.parquet(table)
    w = Window.partitionBy("order_id").orderBy(F.col(BATCH_COLUMN).desc())
    newest = log.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return newest.where(~F.col(TOMBSTONE)).select(*MILESTONE_COLUMNS)


def streaming_order_milestones(changes_stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Drain the state-change stream, updating milestones per affected order."""
    spark = changes_stream.sparkSession
    use_rocksdb_state(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        given = lambda name: F.nullif(F.col(name), F.lit(""))
        changes = batch.select(
            given("order_id").alias("order_id"), given("change_id").alias("state_change_id"), "state_id", "user_id",
            datetime_from_text("created_at").alias("changed_at"), "present")
        # An absent row adds nothing to the pivot but keeps its order in it.
        fresh = order_milestones(changes, also=[(~F.bool_or("present")).alias(TOMBSTONE)])
        write_batch(fresh, table, batch_id)

    query = (changes_of_touched_orders(changes_stream).writeStream.foreachBatch(update)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_milestones(spark, table)
