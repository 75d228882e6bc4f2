"""Operators against brute-force versions on small made-up rows, including hot keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from labaudit.operators.components import connected_components
from labaudit.operators.dedup import latest_per_key
from labaudit.operators.ranges import validity_join
from labaudit.operators.ranking import first_value_by, last_value_by
from labaudit.operators.sequence import previous_in_sequence
from labaudit.plans.reports import duplicate_instrument_groups

T0 = dt.datetime(2026, 1, 1, 3, 0, 0)


def test_latest_per_key_keeps_deleted_ids(spark):
    rows = [(1, "old", T0), (1, "new", T0 + dt.timedelta(days=1)), (2, "only-old", T0),
            (3, "copy", T0), (3, "copy", T0)]
    df = spark.createDataFrame(rows, "id bigint, v string, _ingested_at timestamp_ntz")
    got = sorted((r.id, r.v) for r in latest_per_key(df, "id").collect())
    assert got == [(1, "new"), (2, "only-old"), (3, "copy")]


def test_first_and_last_value_order(spark):
    rows = [  # (group, user, time, id)
        ("g", "a", T0, 5), ("g", "b", T0, 3), ("g", "c", T0 + dt.timedelta(hours=1), 9),
        ("g", "d", None, 1),
        ("h", "x", None, 2), ("h", "y", None, 7),
        ("k", None, T0, 1), ("k", "z", T0 + dt.timedelta(hours=1), 2),
    ]
    df = spark.createDataFrame(rows, "g string, u string, t timestamp_ntz, i bigint")
    got = {r.g: (r.first, r.last) for r in df.groupBy("g").agg(
        first_value_by("u", "t", "i").alias("first"), last_value_by("u", "t", "i").alias("last")).collect()}
    # Earliest time wins, ties by the smaller id; latest time wins, ties by the larger id;
    # NULL times sort last both ways; a NULL user on the chosen row stays NULL.
    assert got["g"] == ("b", "c")
    assert got["h"] == ("x", "y")
    assert got["k"] == (None, "z")


def _bands(spark):
    rows = [(dt.date(1900, 1, 1), dt.date(2022, 10, 4), 0.202),
            (dt.date(2022, 10, 5), dt.date(2025, 7, 25), 0.2),
            (dt.date(2025, 8, 1), dt.date(2099, 12, 31), 1.0)]
    return spark.createDataFrame(rows, "valid_from date, valid_to date, floor double")


def test_validity_join_both_strategies(spark):
    certs = spark.createDataFrame(
        [("a", dt.date(2022, 10, 4)), ("b", dt.date(2022, 10, 5)), ("c", None),
         ("d", dt.date(2025, 7, 28)), ("e", dt.date(2030, 1, 1))], "k string, d date")
    expected = {"a": 0.202, "b": 0.2, "c": None, "d": None, "e": 1.0}
    for limit in (10000, 1):
        got = {r.k: r.floor for r in validity_join(certs, _bands(spark), "d",
                                                   broadcast_max_rows=limit).collect()}
        assert got == expected, limit


def _union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(1, 40)]                   # a long chain
    edges += [(100, j) for j in range(101, 160)]                  # a hot hub
    edges += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(60)]
    nodes = sorted({x for e in edges for x in e if e[0] != e[1]})
    df = spark.createDataFrame([e for e in edges if e[0] != e[1]], "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find_groups([e for e in edges if e[0] != e[1]], nodes)


def test_duplicate_instrument_groups_brute_force(spark):
    # Made-up instruments: serials differing in case and white space, shared
    # internal codes, a chain linking three records, and one busy serial.
    rows = [
        ("1", "SN-1", None), ("2", " sn-1\t", None),            # same serial after normalizing
        ("3", "X9", "INT-7"), ("4", "Y8", "INT-7"),             # same internal code
        ("5", "Y8", None),                                      # chains 4 to 5 by serial
        ("6", "", "INT-9"), ("7", "", None), ("8", None, None),  # empty serials never link
        ("9", "solo", "INT-10"),
    ] + [(str(100 + i), "HOT", None) for i in range(30)]
    df = spark.createDataFrame(rows, "instrument_id string, serial_number string, internal_id string")
    got = {r.instrument_id: (r.group_id, r.group_size) for r in duplicate_instrument_groups(df).collect()}

    def norm(s):
        return None if s is None else "".join(s.lower().split())

    ids = [int(r[0]) for r in rows]
    pairs = []
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            sa, sb = norm(a[1]), norm(b[1])
            if (sa and sb and sa == sb) or (a[2] is not None and a[2] == b[2]):
                pairs.append((int(a[0]), int(b[0])))
    comp = _union_find_groups(pairs, ids)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {str(n): (str(c), sizes[c]) for n, c in comp.items() if sizes[c] >= 2}
    assert got == expected


def test_previous_in_sequence_matches_lag(spark):
    rng = random.Random(3)
    rows = []
    for k in range(60):  # "hot" holds most rows, several per day and tied times
        key = "hot" if k < 45 else f"k{k % 4}"
        t = T0 + dt.timedelta(days=rng.randint(0, 5), hours=rng.choice([0, 0, 5, 11]))
        rows.append((key, str(1000 + k), t))
    df = spark.createDataFrame(rows, "key string, oid string, t timestamp_ntz")
    got = {r.oid: r.prev for r in previous_in_sequence(
        df, "key", "t", F.col("oid").cast("bigint"), out="prev").collect()}
    w = Window.partitionBy("key").orderBy("t", F.col("oid").cast("bigint"))
    want = {r.oid: r.prev for r in df.select("oid", F.lag("t").over(w).alias("prev")).collect()}
    assert got == want
