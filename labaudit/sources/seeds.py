"""Small reference tables kept as CSV files with a header: limits, uncertainty bands, labels.

Schemas are explicit, so numeric-looking serials stay text and empty fields
read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AMBIENT_LIMITS_SCHEMA = T.StructType([
    T.StructField("magnitude_id", T.IntegerType()),
    T.StructField("magnitude", T.StringType()),
    T.StructField("lower_limit", T.DoubleType()),
    T.StructField("upper_limit", T.DoubleType()),
    T.StructField("procedure_version", T.StringType()),
])

UNCERTAINTY_BANDS_SCHEMA = T.StructType([
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("min_temp_u", T.DoubleType()),
    T.StructField("min_hum_u", T.DoubleType()),
])

GOLDEN_LABELS_SCHEMA = T.StructType([
    T.StructField("pdf_filename", T.StringType()),
    T.StructField("true_order_id", T.StringType()),
    T.StructField("true_serial_number", T.StringType()),
    T.StructField("true_temperature", T.DoubleType()),
    T.StructField("true_humidity", T.DoubleType()),
])


def seed_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV seed with a header; empty fields become NULL; bad rows fail the read."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
