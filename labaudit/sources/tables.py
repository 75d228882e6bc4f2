"""Reading the laboratory's tables from a folder of Parquet files.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers return lazy
DataFrames; projections and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five operational tables loaded daily into the raw snapshot log.
SNAPSHOT_TABLES = (
    "marcas",
    "modelos",
    "instrumentos_clientes",
    "ordenes",
    "cambios_estados_ordenes",
)

# Certificate files, extracted texts, stored model answers and hand labels.
DOCUMENT_TABLES = (
    "listado_archivos",
    "textos_certificados",
    "respuestas_llm",
    "etiquetas_oro",
)

# Small reference tables: ambient limits and dated uncertainty floors.
REFERENCE_TABLES = ("limites_ambientales", "bandas_incertidumbre")

ALL_TABLES = SNAPSHOT_TABLES + DOCUMENT_TABLES + REFERENCE_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one folder, by attribute or name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self[name]
        raise AttributeError(name)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``root`` as a stream of arriving Parquet files.

    A table stored as a folder streams every file added to the folder; a table
    stored as a single file streams that file. The schema is taken from the
    table's current files.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
