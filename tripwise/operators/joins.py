"""Join helpers: broadcast a dimension only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor. Above it the join falls back to
# a shuffle join, which adaptive execution splits when a key is skewed.
MAX_BROADCAST_ROWS = 2_000_000
# Dimensions up to this many rows are materialized once as a local table, so later plans neither
# re-read nor re-aggregate their source.
LOCAL_ROWS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast after checking its size; larger tables join by shuffle instead."""
    head = df.limit(LOCAL_ROWS + 1).collect()
    if len(head) <= LOCAL_ROWS:
        return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
