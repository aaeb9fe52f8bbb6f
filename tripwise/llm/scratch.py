"""Intermediate tables of one run, written to the shared folder all executors see.

A written table is computed once, survives lost executors and cuts the lineage of what follows.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from tripwise.storage import new_run_dir


class Scratch:
    """Names and removes the intermediate tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = new_run_dir(spark, job)
        self._made = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write df and return a DataFrame that reads the written table."""
        self._made += 1
        path = f"{self._root}/{self._made:03d}"
        df.write.parquet(path)
        kept = self._spark.read.schema(df.schema).parquet(path)
        kept.scratch_path = path
        return kept

    def tidy(self) -> None:
        """Have Spark remove the shuffle files of finished steps now.

        It does so as soon as the driver has collected the plans that made them as garbage, which a
        driver with memory to spare may put off until the disks are full."""
        gc.collect()
        self._spark._jvm.System.gc()

    def drop(self, kept: DataFrame) -> None:
        """Remove a table that keep() wrote in this run and that nothing reads any more."""
        path = kept.scratch_path
        if not path.startswith(f"{self._root}/"):
            raise ValueError(f"not a table of this run: {path}")
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        files = hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        files.delete(hadoop_path, True)
