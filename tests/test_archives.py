import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from tripwise.sources.archives import read_zipped_parquet


def _parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def test_members_of_both_layouts_unpack_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2019, 2, 3, 4, 5, 6)
    # Made-up trips: a current-layout member and an older-layout member with 32-bit ids.
    current = pa.table(
        {
            "hvfhs_license_num": ["HV0003", "HV0005"],
            "PULocationID": pa.array([161, 7], pa.int64()),
            "request_datetime": pa.array([t, None], pa.timestamp("us")),
            "trip_miles": [1.25, float("nan")],
            "source_file": ["fhvhv_tripdata_2019-02.parquet"] * 2,
        }
    )
    legacy = pa.table(
        {
            "source_file": ["fhvhv_tripdata_2019-02.parquet"],
            "PULocationID": pa.array([42], pa.int32()),
            "hvfhs_license_num": [" HV0003"],
        }
    )
    with zipfile.ZipFile(os.path.join(folder, "fhvhv_tripdata_2019-02.zip"), "w") as archive:
        archive.writestr("a.parquet", _parquet_bytes(current))
        archive.writestr("b.parquet", _parquet_bytes(legacy))
        archive.writestr("readme.txt", "not a trip file")
    rows = read_zipped_parquet(spark, folder).collect()
    got = sorted((r.hvfhs_license_num, r.PULocationID, r.request_datetime, r.trip_miles) for r in rows if r.trip_miles == r.trip_miles)
    assert len(rows) == 3
    assert got == [(" HV0003", 42, None, None), ("HV0003", 161, t, 1.25)]
    assert any(r.trip_miles != r.trip_miles for r in rows)  # the NaN passes through
