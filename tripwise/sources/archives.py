"""Zipped monthly Parquet archives, unpacked on the executors.

Each archive is read as one binary row and unpacked inside a task with ``zipfile`` and PyArrow;
its Parquet members are decoded batch by batch, aligned to the declared schema by column name and
streamed back as Arrow record batches, so no archive passes through the driver and a task holds
one archive's bytes plus one batch. Spark's binary file source caps a file at 2 GiB; larger
months should be archived as several files.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripwise.schema import LANDING_SCHEMA

BATCH_ROWS = 65_536

# Ship this module's functions to the executors by value, so tasks need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _aligned_batches(table: pa.Table, target: pa.Schema):
    columns = []
    for field in target:
        if field.name in table.column_names:
            columns.append(table.column(field.name).cast(field.type))
        else:
            columns.append(pa.nulls(table.num_rows, type=field.type))
    aligned = pa.Table.from_arrays(columns, schema=target)
    yield from aligned.to_batches(max_chunksize=BATCH_ROWS)


def unpack_archives(target: pa.Schema):
    """A mapInArrow function: (path, content) batches in, unpacked trip rows out."""

    def unpack(batches):
        for batch in batches:
            for content in batch.column("content").to_pylist():
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in sorted(archive.namelist()):
                        if not member.endswith(".parquet"):
                            continue
                        parquet = pq.ParquetFile(io.BytesIO(archive.read(member)))
                        for chunk in parquet.iter_batches(batch_size=BATCH_ROWS):
                            yield from _aligned_batches(pa.Table.from_batches([chunk]), target)

    return unpack


def read_zipped_parquet(
    spark: SparkSession,
    uri: str,
    schema: T.StructType = LANDING_SCHEMA,
    pattern: str = "*.zip",
) -> DataFrame:
    """Rows of every Parquet file inside the zip archives under uri, under a declared schema."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(uri).select("content")
    return archives.mapInArrow(unpack_archives(to_arrow_schema(schema)), schema)
