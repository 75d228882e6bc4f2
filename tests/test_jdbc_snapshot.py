"""Loading a snapshot from a database over JDBC, with Spark's bundled in-process Derby.

The in-memory Derby database lives inside the test's own JVM; no server or
port is involved.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from labaudit.plans import snapshots

RUN_TS = dt.datetime(2026, 1, 9, 3, 0, 0)


def test_partitioned_jdbc_read_and_append(spark, sf001):
    url = f"jdbc:derby:memory:lab{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    source = (spark.read.parquet(f"{sf001}/ordenes.parquet")
              .where("_ingested_at = (SELECT max(_ingested_at) FROM parquet.`%s/ordenes.parquet`)" % sf001)
              .drop("_ingested_at"))
    source.write.jdbc(url, "ORDENES", mode="overwrite", properties=props)

    bounds = source.selectExpr("min(id)", "max(id)").first()
    read = snapshots.jdbc_snapshot_scan(spark, url, "ORDENES", props, column="ID",
                                        lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=4)
    assert read.rdd.getNumPartitions() == 4
    assert read.count() == source.count()

    log = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")
    report = snapshots.snapshot_ingest(spark, {"ordenes": lambda: read}, log, RUN_TS).collect()
    assert [tuple(r) for r in report] == [("ordenes", "LOADED", source.count())]
    stored = spark.read.parquet(f"{log}/ordenes")
    assert stored.where(f"_ingested_at = timestamp_ntz'{RUN_TS}'").count() == source.count()


def test_failed_read_fails_only_that_table(spark, sf001):
    log = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")

    def broken():
        raise OSError("source database unreachable")  # made-up failure for the test

    ok = spark.read.parquet(f"{sf001}/marcas.parquet").drop("_ingested_at")
    report = {r.table: (r.status, r.rows) for r in snapshots.snapshot_ingest(
        spark, {"ordenes": broken, "marcas": lambda: ok}, log, RUN_TS).collect()}
    assert report == {"ordenes": ("FAILED", 0), "marcas": ("LOADED", ok.count())}
