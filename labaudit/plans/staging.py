"""Current-state views of the operational snapshot log, and the instrument dimension.

Each staging view keeps the newest snapshot row per source id, renames the
Spanish source columns, turns keys into decimal text and times into typed
values. For views joined on their own key later, the key becomes text before
deduplication, so the output is already partitioned by the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labaudit.functions.decode import (
    as_text,
    datetime_from_text,
    decode_priority,
    int_flag,
    yes_no_flag,
)
from labaudit.operators.broadcast import broadcast_if_small
from labaudit.operators.dedup import latest_per_key

# The laboratory's own customer id; its instruments are left out of the dimension.
LAB_CUSTOMER_ID = "124"


def current_brands(marcas: DataFrame) -> DataFrame:
    """Newest row per brand id: ``brand_id, instrument_brand`` (name unchanged)."""
    df = marcas.select(as_text("id").alias("brand_id"),
                       F.col("nombre").alias("instrument_brand"),
                       "_ingested_at")
    return latest_per_key(df, "brand_id").drop("_ingested_at")


def current_models(modelos: DataFrame) -> DataFrame:
    """Newest row per model id, keys as text."""
    df = modelos.select(as_text("id").alias("model_id"),
                        as_text("id_marca").alias("brand_id"),
                        as_text("id_tipo_instrumento").alias("instrument_type_id"),
                        F.col("nombre").alias("instrument_model"),
                        "_ingested_at")
    return latest_per_key(df, "model_id").drop("_ingested_at")


def current_customer_instruments(instrumentos: DataFrame) -> DataFrame:
    """Newest row per customer instrument; serial and internal code unchanged."""
    df = instrumentos.select(as_text("id").alias("instrument_id"),
                             as_text("id_cliente").alias("customer_id"),
                             as_text("id_modelo").alias("model_id"),
                             F.col("nro_serie").alias("serial_number"),
                             F.col("id_interno_empresa").alias("internal_id"),
                             "_ingested_at")
    return latest_per_key(df, "instrument_id").drop("_ingested_at")


def current_orders(ordenes: DataFrame) -> DataFrame:
    """Newest row per work order, typed, with decoded priority and on-site flag."""
    df = ordenes.select(
        as_text("id").alias("order_id"),
        as_text("id_instrumento_cliente").alias("instrument_id"),
        as_text("remito_in").alias("entry_note_id"),
        as_text("remito_out").alias("delivery_note_id"),
        as_text("id_ultimo_estado").alias("last_state_id"),
        decode_priority("prioridad").alias("priority_level"),
        yes_no_flag("calibracion_in_situ").alias("is_onsite_calibration"),
        datetime_from_text("created_at").alias("created_at"),
        datetime_from_text("fecha_ingreso").alias("entered_at"),
        datetime_from_text("fecha_calibracion").alias("calibrated_at"),
        datetime_from_text("fecha_aprobado").alias("approved_at"),
        datetime_from_text("fecha_certificado").alias("certified_at"),
        datetime_from_text("fecha_entrega").alias("delivered_at"),
        F.col("fechapactada").cast("date").alias("promised_date"),
        "_ingested_at",
    )
    return latest_per_key(df, "order_id").drop("_ingested_at")


def current_state_changes(cambios: DataFrame) -> DataFrame:
    """Newest row per state change, typed, with the two notification flags.

    The state log is the largest table and no later join uses its own key, so
    it is deduplicated on the raw numeric id (a cheaper shuffle and sort than
    text) and typed afterwards.
    """
    newest = latest_per_key(
        cambios.select("id", "id_orden", "id_estado", "id_usuario", "created_at", "motivo",
                       "notificado", "notificado_cc", "_ingested_at"), "id")
    return newest.select(
        as_text("id").alias("state_change_id"),
        as_text("id_orden").alias("order_id"),
        as_text("id_estado").alias("state_id"),
        as_text("id_usuario").alias("user_id"),
        datetime_from_text("created_at").alias("changed_at"),
        F.col("motivo").alias("change_reason"),
        int_flag("notificado").alias("is_pickup_notified"),
        int_flag("notificado_cc").alias("is_certificate_notified"),
    )


def named_models(models: DataFrame, brands: DataFrame) -> DataFrame:
    """Models with the names of their brands; an unknown brand gives a NULL name."""
    return (models.select("model_id", "brand_id", "instrument_model")
            .join(brands.select("brand_id", "instrument_brand"), "brand_id", "left")
            .select("model_id", "instrument_brand", "instrument_model"))


def instrument_dimension(instruments: DataFrame, models: DataFrame, brands: DataFrame,
                         excluded_customer: str = LAB_CUSTOMER_ID) -> DataFrame:
    """Customer instruments with model and brand names.

    Inputs are the current views. Instruments of ``excluded_customer`` and those
    with no customer are left out; unknown models or brands give NULL names.
    Models and brands are reference lists that do not grow with the orders:
    after a bounded size check the named model list is broadcast, so the
    instruments keep their partitioning by ``instrument_id`` for the joins that
    follow. A model list above the bound is joined by a shuffle instead.
    """
    return (instruments
            .where(F.col("customer_id") != F.lit(excluded_customer))
            .join(broadcast_if_small(named_models(models, brands)), "model_id", "left")
            .select("instrument_id", "serial_number", "instrument_brand", "instrument_model"))
