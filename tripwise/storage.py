"""Where jobs keep their datasets, and small file-system checks through Hadoop.

Jobs write to the shared folder named by the session's ``spark.checkpoint.dir``, so every
executor sees the same files and lineage can be cut with reliable checkpoints. Paths may use any
Hadoop-compatible scheme (hdfs://, s3a://, abfss://, file:).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/tripwise/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail before any work when a dataset path already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite existing dataset: {path}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record finished work)."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def files_signature(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A digest of every file under the given paths (name, length and modification time) and
    a salt naming what is derived from them.

    Read from file-system metadata only, so it costs no Spark job; any rewrite of an input
    changes it."""
    import hashlib

    digest = hashlib.sha256(salt.encode())
    for path in sorted(paths):
        fs, hpath = _fs_path(spark, path)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
            digest.update(b"\n")
    return digest.hexdigest()[:32]


def checkpointed(df):
    """Materialize df to the shared checkpoint folder and cut its lineage.

    Used where a result must stay fixed across re-runs of tasks (a partition tag, a sketch) or is
    read several times. The folder is the one the session names in spark.checkpoint.dir."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
