import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tripwise.sources.trips import read_landing, union_by_name


def _month_file(folder, name, order, null_fee):
    """A made-up monthly file: two identical trips, columns in the given order."""
    t = dt.datetime(2020, 1, 1, 8, 0)
    cols = {
        "source_file": pa.array(["fhvhv_tripdata_2020-01.parquet"] * 2),
        "PULocationID": pa.array([7, 7], pa.int32()),
        "trip_miles": pa.array([1.5, 1.5]),
        "request_datetime": pa.array([t, t], pa.timestamp("us")),
        "airport_fee": pa.nulls(2) if null_fee else pa.array([2.5, 2.5]),
    }
    path = os.path.join(folder, name)
    pq.write_table(pa.table({c: cols[c] for c in order}), path)
    return path


def test_files_of_different_layouts_read_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = _month_file(folder, "a.parquet", ["source_file", "PULocationID", "trip_miles", "request_datetime", "airport_fee"], True)
    b = _month_file(folder, "b.parquet", ["airport_fee", "request_datetime", "trip_miles", "PULocationID", "source_file"], False)
    rows = read_landing(spark, a, b).select("PULocationID", "trip_miles", "airport_fee", "tips").collect()
    assert len(rows) == 4
    assert sorted((r.PULocationID, r.trip_miles, r.airport_fee is None, r.tips) for r in rows) == [
        (7, 1.5, False, None),
        (7, 1.5, False, None),
        (7, 1.5, True, None),
        (7, 1.5, True, None),
    ]
    frames = [spark.read.parquet(a), spark.read.parquet(b)]
    merged = union_by_name(frames)
    assert merged.count() == 4 and dict(merged.dtypes)["airport_fee"] == "double"


def _newton(x, y, steps=50):
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (y - p)
        hess = xb.T @ (xb * (p * (1 - p))[:, None])
        w += np.linalg.solve(hess, grad)
    return w
