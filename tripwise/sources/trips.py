"""Reading landed trip files and the borough lists.

A folder of tables holds ``<name>.parquet`` for each table: ``fhv_trips`` (the current file
layout), ``fhv_trips_legacy`` (the older layout) and ``borough_zones``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions import source_month
from tripwise.schema import LANDING_SCHEMA, MONTH_PARTITION

CURRENT_TABLE = "fhv_trips"
LEGACY_TABLE = "fhv_trips_legacy"
ZONES_TABLE = "borough_zones"
TRIP_TABLES = (CURRENT_TABLE, LEGACY_TABLE)
# File names of both trip tables in a folder of tables.
TRIP_FILE_PATTERN = f"{CURRENT_TABLE}*.parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as stored, with its own column order and types."""
    return spark.read.parquet(table_path(data_dir, name))


def read_landing(spark: SparkSession, *uris: str, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """Read monthly trip files of any layout as one table under a declared schema.

    Parquet columns are matched by name, so files whose columns come in another order line up;
    32-bit ids widen to BIGINT and a column a file lacks, or stores as all-NULL, reads as NULL of
    the declared type. All paths go to a single scan, so file listing, filter pushdown and column
    pruning apply once to every month.
    """
    return spark.read.schema(schema).parquet(*uris).select(*[f.name for f in schema.fields])


def union_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of both trip layouts as one table in the current layout (the landing rows)."""
    return read_landing(spark, *(table_path(data_dir, t) for t in TRIP_TABLES))


def union_by_name(frames: list[DataFrame], schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """UNION ALL of already-read monthly frames, matched by column name and cast to the schema.

    Duplicates are kept. Prefer read_landing for files, which plans one scan instead of many."""
    aligned = [
        f.select(
            *[
                (F.col(c.name) if c.name in f.columns else F.lit(None)).cast(c.dataType).alias(c.name)
                for c in schema.fields
            ]
        )
        for f in frames
    ]
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The borough lists: one row per borough with an array of location ids."""
    return read_table(spark, data_dir, ZONES_TABLE)


def with_source_month(df: DataFrame) -> DataFrame:
    """Add the partition column: the YYYY-MM of the landed file."""
    return df.withColumn(MONTH_PARTITION, source_month("source_file"))
