"""Listing the files of a dataset from storage metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import source_month


def file_manifest(spark: SparkSession, uri: str, pattern: str = "*.parquet") -> DataFrame:
    """One row per file under uri matching pattern: file_name, source_month (from a
    ``source_month=`` folder, else from the name), bytes and modified.

    Only the file listing is read: the binary file source skips file contents when the content
    column is not selected."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(uri)
        .select("path", "length", "modificationTime")
    )
    from_folder = F.nullif(F.regexp_extract("path", r"source_month=(\d{4}-\d{2})", 1), F.lit(""))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(
        name.alias("file_name"),
        F.coalesce(from_folder, source_month(name)).alias("source_month"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
    )
