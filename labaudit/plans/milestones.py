"""Order milestones: the state log pivoted into one row per order.

For each order: the time of each milestone, the user responsible for it and the
durations between milestones in days. Earliest times are taken for states that
start a stage (entered, in process, calibrated, uploaded, canceled) and latest
times for states that can be repeated before moving on (emitted, approved).

The whole pivot is one ``groupBy(order_id).agg(...)`` of conditional
aggregates. Users of the first or last change of a state come from
``min_by``/``max_by`` over an explicit ordering, so the job needs a single
shuffle on ``order_id`` with map-side partial aggregation, and a very busy order
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.functions.durations import days_between
from labaudit.operators.ranking import first_value_by, last_value_by

# Order states of the order system (state 7 is not mapped and is ignored).
STATE_IDS = {
    "entered": "1",
    "in_process": "2",
    "calibrated": "3",
    "emitted": "4",
    "uploaded": "5",
    "canceled": "6",
    "approved": "8",
}

# Milestone times: earliest change for these states, latest for the others.
EARLIEST_TIME = ("entered", "in_process", "calibrated", "uploaded", "canceled")
LATEST_TIME = ("emitted", "approved")
TIME_COLUMNS = ("entered", "in_process", "calibrated", "emitted", "approved",
                "uploaded", "canceled")

# Responsible users: smallest user id as text for the first two states, user of
# the first change for calibrated and uploaded, of the last for emitted and approved.
SMALLEST_USER = ("entered", "in_process")
FIRST_USER = ("calibrated", "uploaded")
LAST_USER = ("emitted", "approved")
USER_COLUMNS = ("entered", "in_process", "calibrated", "emitted", "approved", "uploaded")

# Stage durations in days: (column, from milestone, to milestone).
DURATIONS = (
    ("days_entered", "entered", "in_process"),
    ("days_in_process", "in_process", "calibrated"),
    ("days_to_emit", "calibrated", "emitted"),
    ("days_to_approve", "emitted", "approved"),
    ("days_to_upload", "approved", "uploaded"),
    ("days_certificate_delay", "calibrated", "uploaded"),
)

MILESTONE_COLUMNS = (
    ["order_id"]
    + [f"ts_{m}" for m in TIME_COLUMNS]
    + [f"user_{m}" for m in USER_COLUMNS]
    + [name for name, _, _ in DURATIONS]
)


def milestone_aggregates(state_ids: dict[str, str] | None = None) -> list:
    """The conditional aggregates of the pivot, over current state-change rows."""
    ids = STATE_IDS if state_ids is None else state_ids
    state, time, user = F.col("state_id"), F.col("changed_at"), F.col("user_id")
    tie = F.col("state_change_id").cast("bigint")
    aggs = []
    for m in TIME_COLUMNS:
        pick = F.min if m in EARLIEST_TIME else F.max
        aggs.append(pick(F.when(state == ids[m], time)).alias(f"ts_{m}"))
    for m in USER_COLUMNS:
        is_state = state == ids[m]
        if m in SMALLEST_USER:
            agg = F.min(F.when(is_state, user))
        elif m in FIRST_USER:
            agg = first_value_by(user, time, tie, where=is_state)
        else:
            agg = last_value_by(user, time, tie, where=is_state)
        aggs.append(agg.alias(f"user_{m}"))
    return aggs


def with_durations(pivot: DataFrame) -> DataFrame:
    return pivot.select(
        "order_id",
        *[f"ts_{m}" for m in TIME_COLUMNS],
        *[f"user_{m}" for m in USER_COLUMNS],
        *[days_between(f"ts_{a}", f"ts_{b}").alias(name) for name, a, b in DURATIONS],
        *[c for c in pivot.columns if c not in MILESTONE_COLUMNS],
    )


def order_milestones(state_changes: DataFrame, state_ids: dict[str, str] | None = None,
                     also: Sequence[Column] = ()) -> DataFrame:
    """One row per order id of the current state log (a NULL order id is one group).

    ``also`` are further named aggregates of each order's changes, appended to the result.
    """
    pivot = state_changes.groupBy("order_id").agg(*milestone_aggregates(state_ids), *also)
    return with_durations(pivot)
