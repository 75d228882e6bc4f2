"""The nightly job, night after night, on stores that grow from one night to the next.

Each step of a night stores its result in a folder of that night. A night that broke off is started
again with the same arguments: it keeps the steps that were completed and repeats only the others, so
nothing is loaded twice and no answer is paid for twice.

A load repeats every row of the order system, but few of them are new or changed. So each night keeps only
changes, and it computes milestones and audits certificates anew only for orders that they touch. It parses only its
own answers. The results equal those of computing everything from all loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labaudit.functions.decode import as_text, instant
from labaudit.operators.broadcast import broadcast_if_small, materialize_once
from labaudit.operators.dedup import changed_rows, latest_per_key
from labaudit.plans import audit, evaluation, extraction, milestones, parsing, staging
from labaudit.sources.sinks import path_exists, publish_table, write_once

REPORT = ("night date, rows_loaded bigint, ledger_added bigint, ledger_total bigint, audited bigint, "
          "compliant bigint, changed bigint")
STATE_LOG = "cambios_estados_ordenes"
# Columns that milestones and the audit depend on; other columns of the kept changes can be out of date.
VALUES = {
    STATE_LOG: ["id_orden", "id_estado", "id_usuario", "created_at"],
    "ordenes": ["id_instrumento_cliente", "remito_in", "calibracion_in_situ", "fecha_calibracion"],
    "instrumentos_clientes": ["id_cliente", "id_modelo", "nro_serie"],
}
REGISTER = "pdf_filename string, check_name string, opened date, closed date, order_id string"


@dataclass
class Nights:
    """The stores below ``folder`` and what every night needs besides the operational tables."""

    spark: SparkSession
    folder: str
    texts: DataFrame
    backend: extraction.ModelBackend
    labels: DataFrame
    limits: DataFrame
    bands: DataFrame

    def _of_night(self, table: str, night: dt.date) -> str:
        return f"{self.folder}/{table}/night={night}"

    def load(self, night: dt.date, sources: dict[str, Callable[[], DataFrame]]) -> int:
        """Append the night's rows of each table to the raw log; the number of rows. An empty table is skipped."""
        loaded = 0
        for name, read in sources.items():
            path = self._of_night(f"raw/{name}", night)
            try:
                loaded += write_once(self.spark, path, read).count()
            except Exception as cause:
                raise RuntimeError(f"night {night}: loading {name} failed") from cause
        return loaded

    def raw(self, name: str) -> DataFrame:
        """All rows of a table that were loaded so far."""
        return self.spark.read.parquet(f"{self.folder}/raw/{name}").drop("night")

    @cached_property
    def _catalog(self) -> DataFrame:
        """Names, dates and lengths of all texts; the texts themselves are read once for all nights."""
        return materialize_once(extraction.text_catalog(self.texts))

    def extract(self, night: dt.date) -> int:
        """Ask the model for every text of up to this night that the ledger lacks; the number of answers."""
        until = dt.datetime.combine(night + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        catalog = self._catalog.where(F.col("file_date") < instant(until))
        return extraction.run_increment(self.spark, catalog, f"{self.folder}/ledger", self.backend,
                                        until, n=None, texts=self.texts, run_id=str(night)).count()

    def _continues(self, table: str, last: dt.date | None) -> bool:
        """Whether the night before has completed its part of a table that every night continues."""
        return last is not None and path_exists(self.spark, f"{self._of_night(table, last)}/_SUCCESS")

    def _until(self, table: str, night: dt.date) -> DataFrame:
        """A continued table as of the end of ``night``."""
        return self.spark.read.parquet(f"{self.folder}/{table}").where(F.col("night") <= F.lit(night))

    def accepted(self, night: dt.date, last: dt.date | None) -> DataFrame:
        """Every accepted certificate of the ledger. Ledger rows never change, so only the night's own are parsed."""
        def build() -> DataFrame:
            ledger = f"{self.folder}/ledger"
            if self._continues("certificates", last):
                ledger = f"{ledger}/{extraction.RUN_COLUMN}={night}"
            return parsing.accepted_records(parsing.parse_triage(extraction.read_ledger(self.spark, ledger)))

        write_once(self.spark, self._of_night("certificates", night), build)
        return self._until("certificates", night).drop("night")

    def changes(self, name: str, night: dt.date, last: dt.date | None) -> DataFrame:
        """Rows of the night's load that are new or differ from those before; all rows on the first night."""
        def build() -> DataFrame:
            if not self._continues(f"changes/{name}", last):
                former = F.struct(*[F.col(c) for c in VALUES[name]])
                return self.raw(name).withColumn("before", F.when(F.lit(False), former))
            load = self.spark.read.parquet(self._of_night(f"raw/{name}", night))
            return changed_rows(load, self._until(f"changes/{name}", last), "id", VALUES[name])

        return write_once(self.spark, self._of_night(f"changes/{name}", night), build)

    def milestones(self, night: dt.date, last: dt.date | None) -> DataFrame:
        """Milestones of every order; those of orders without a change are taken from the nights before."""
        continues = self._continues("order_milestones", last) and self._continues(f"changes/{STATE_LOG}", last)
        changed = self.changes(STATE_LOG, night, last)

        def build() -> DataFrame:
            log = self._until(f"changes/{STATE_LOG}", night) if continues else changed
            if not continues:
                return milestones.order_milestones(staging.current_state_changes(log)).withColumn("exists", F.lit(True))
            # A row can move to another order, which changes both.
            orders = broadcast_if_small(changed.select("id_orden").union(changed.where("before is not null").select("before.id_orden"))
                                        .distinct().select(F.col("id_orden").alias("touched")))
            ids = log.join(orders, F.col("id_orden").eqNullSafe(F.col("touched")), "left_semi").select(F.col("id").alias("of_order")).distinct()
            current = staging.current_state_changes(log.join(broadcast_if_small(ids), F.col("id").eqNullSafe(F.col("of_order")), "left_semi"))
            touched = orders.select(as_text("touched").alias("touched"))
            same = F.col("order_id").eqNullSafe(F.col("touched"))
            pivot = milestones.order_milestones(current.join(touched, same, "left_semi")).withColumn("exists", F.lit(True))
            # An order that lost all its rows stays as one that no longer exists.
            return touched.join(pivot, same, "left").withColumn("order_id", F.col("touched")).drop("touched")

        write_once(self.spark, self._of_night("order_milestones", night), build)
        stored = self._until("order_milestones", night)
        # The first night holds nearly all orders: only the few of later nights are sorted.
        first = F.col("night") == F.lit(stored.agg(F.min("night")).first()[0])
        later = latest_per_key(stored.where(~first), "order_id", "night")
        replaced = broadcast_if_small(later.select(F.col("order_id").alias("replaced")))
        newest = stored.where(first).join(replaced, F.col("order_id").eqNullSafe(F.col("replaced")), "left_anti").unionByName(later)
        return publish_table(newest.where("exists").drop("exists", "night"), f"{self.folder}/int_orders_pivoted")

    @cached_property
    def _rules(self) -> str:
        """A fingerprint of the limits and bands that certificates are judged by."""
        total = lambda df: df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()[0]
        return f"{total(self.limits)} {total(self.bands)}"

    def _named_models(self, night: dt.date) -> DataFrame:
        return staging.named_models(staging.current_models(self._until("raw/modelos", night)),
                                    staging.current_brands(self._until("raw/marcas", night)))

    def _touched_orders(self, night: dt.date, last: dt.date) -> DataFrame:
        """Orders (``touched``) for which the night changed anything that their certificates are checked against."""
        of_night = lambda table: self.spark.read.parquet(self._of_night(table, night))
        models = self._named_models(night).subtract(self._named_models(last)).select(F.col("model_id").alias("renamed"))
        instruments = self._until("changes/instrumentos_clientes", night)
        renamed = instruments.join(broadcast_if_small(models), as_text("id_modelo") == F.col("renamed"), "left_semi")
        changed = of_night("changes/instrumentos_clientes").select("id").union(renamed.select("id"))
        moved = self._until("changes/ordenes", night).join(
            broadcast_if_small(materialize_once(changed.select(F.col("id").alias("instrument")).distinct())),
            F.col("id_instrumento_cliente") == F.col("instrument"), "left_semi")
        return reduce(DataFrame.union, [
            of_night("order_milestones").select(F.col("order_id").alias("touched")),
            of_night("changes/ordenes").select(as_text("id")), moved.select(as_text("id"))]).distinct()

    def audit(self, night: dt.date, last: dt.date | None) -> DataFrame:
        """Audit every accepted certificate of the ledger against the raw log; stored tables are replaced.

        A certificate keeps its result of the night before unless something changed that it is checked against.
        """
        accepted = self.accepted(night, last)

        def build() -> DataFrame:
            tables = ["certificates", "order_milestones", "audits", "rules", *[f"changes/{name}" for name in VALUES]]
            continues = all(self._continues(table, last) for table in tables)
            rules = write_once(self.spark, self._of_night("rules", night),
                               lambda: self.spark.createDataFrame([(self._rules,)], "rules string"))
            continues = continues and rules.first() == self.spark.read.parquet(self._of_night("rules", last)).first()
            pivot = self.milestones(night, last)
            for name in ("ordenes", "instrumentos_clientes"):
                self.changes(name, night, last)
            orders, instruments = self._until("changes/ordenes", night), self._until("changes/instrumentos_clientes", night)
            certificates, kept = accepted, None
            if continues:
                touched = broadcast_if_small(materialize_once(self._touched_orders(night, last)))
                same = F.col("order_id") == F.col("touched")
                kept = self.spark.read.parquet(self._of_night("audits", last)).join(touched, same, "left_anti")
                certificates = materialize_once(
                    self._until("certificates", last).join(touched, same, "left_semi").drop("night")
                    .unionByName(self.spark.read.parquet(self._of_night("certificates", night))))
                wanted = broadcast_if_small(certificates.select(F.col("order_id").alias("wanted")).distinct())
                orders = materialize_once(orders.join(wanted, as_text("id") == F.col("wanted"), "left_semi"))
                pivot = pivot.join(wanted, F.col("order_id") == F.col("wanted"), "left_semi")
                used = broadcast_if_small(orders.select(F.col("id_instrumento_cliente").alias("used")).distinct())
                instruments = instruments.join(used, F.col("id") == F.col("used"), "left_semi")
            dimension = staging.instrument_dimension(
                staging.current_customer_instruments(instruments),
                staging.current_models(self.raw("modelos")), staging.current_brands(self.raw("marcas")))
            audited = audit.audit_certificates(certificates, staging.current_orders(orders), dimension, pivot, self.limits, self.bands)
            return audited if kept is None else kept.unionByName(audited)

        audited = write_once(self.spark, self._of_night("audits", night), build)
        publish_table(audited, f"{self.folder}/fct_audit")
        publish_table(evaluation.extraction_accuracy(self.labels, accepted), f"{self.folder}/fct_ai_accuracy")
        return audited

    def register(self, night: dt.date, last: dt.date | None) -> DataFrame:
        """Continue the register of non-conformities with the failures of a night's audit.

        A night holds the entries that were open before it, closed now where the check no longer fails, and
        the new ones. Closed entries are not carried on, so a night costs what is open.
        """
        def build() -> DataFrame:
            failing = audit.failed_checks(self.spark.read.parquet(self._of_night("audits", night)))
            if last is None:
                return failing.select("*", F.lit(night).alias("opened"), F.lit(None).cast("date").alias("closed"))
            before = self.spark.read.parquet(self._of_night("register", last)).where("closed is null")
            key = ["pdf_filename", "check_name"]
            now = failing.withColumnRenamed("order_id", "order_now").withColumn("fails", F.lit(True))
            return before.join(now, key, "full").select(
                *key, F.coalesce("order_id", "order_now").alias("order_id"), F.coalesce("opened", F.lit(night)).alias("opened"),
                F.when(F.col("fails").isNull(), F.lit(night)).alias("closed"))

        return write_once(self.spark, self._of_night("register", night), build)

    def whole_register(self, nights: Sequence[dt.date]) -> DataFrame:
        """All entries: those that each night closed, and those still open after the newest."""
        entries = self.spark.read.option("basePath", f"{self.folder}/register").parquet(*[self._of_night("register", n) for n in nights])
        return (entries.where(F.col("closed").isNotNull() | (F.col("night") == F.lit(nights[-1])))
                .select(*[f.name for f in self.spark.createDataFrame([], REGISTER).schema]))

    def run(self, night: dt.date, sources: dict[str, Callable[[], DataFrame]], last: dt.date | None) -> DataFrame:
        """One night; its report row. ``last`` is the night before, whose audit tells what changed."""
        def build() -> DataFrame:
            loaded, added = self.load(night, sources), self.extract(night)
            audited = self.audit(night, last)
            held = extraction.read_ledger(self.spark, f"{self.folder}/ledger").count()
            flags = lambda df, name: df.select("pdf_filename", F.struct(*audit.AUDIT_FLAGS).alias(name))
            changed = 0
            if last is not None:
                before = flags(self.spark.read.parquet(self._of_night("audits", last)), "before")
                changed = flags(audited, "now").join(before, "pdf_filename").where(~F.col("now").eqNullSafe(F.col("before"))).count()
            compliant = audited.where(audit.is_fully_compliant()).count()
            return self.spark.createDataFrame(
                [(night, loaded, added, held, audited.count(), compliant, changed)], REPORT)

        return write_once(self.spark, self._of_night("reports", night), build)
