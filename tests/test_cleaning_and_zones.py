import datetime as dt

from tripwise.operators.cleaning import clean_trips, keep_rule
from tripwise.operators.zones import place_trips, zone_borough_map, zone_list_conflicts
from tripwise.schema import LANDING_SCHEMA

T0 = dt.datetime(2020, 1, 5, 10, 0)


def _landing(spark, rows):
    """Landing rows from partial dicts; unspecified columns are filled with a valid trip."""
    base = {
        "request_datetime": T0,
        "on_scene_datetime": T0,
        "pickup_datetime": T0,
        "dropoff_datetime": T0,
        "trip_miles": 1.0,
        "trip_time": 60,
        "PULocationID": 2,
        "DOLocationID": 2,
        "source_file": "fhvhv_tripdata_2020-01.parquet",
        "landed_at": T0,
    }
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in LANDING_SCHEMA.fields) for r in full], LANDING_SCHEMA)


def test_missing_timestamps_drop_rows(spark):
    rows = [{c: None} for c in ("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime")]
    rows.append({"tips": None})
    out = clean_trips(_landing(spark, rows))
    assert out.count() == 1


def test_distance_bound(spark):
    miles = [15.0, 0.0, -1.0, 15.01, None, float("nan")]
    out = clean_trips(_landing(spark, [{"trip_miles": m} for m in miles]))
    assert sorted(r[0] for r in out.select("trip_miles").collect()) == [-1.0, 0.0, 15.0]


def test_clean_trips_keeps_repeats_and_converts_minutes(spark):
    out = clean_trips(_landing(spark, [{"trip_time": 90}, {"trip_time": 90}, {"trip_time": None}]))
    assert sorted((r[0] is None, r[0]) for r in out.select("trip_time").collect()) == [
        (False, 1.5),
        (False, 1.5),
        (True, None),
    ]
    assert out.where(~keep_rule()).count() == 0


def _zones(spark):
    # Made-up borough lists with an id under two boroughs, a repeated id and a NULL element.
    rows = [
        ("Queens", [5, 6, 6, None]),
        ("Bronx", [5, 7]),
        ("EWR", [1]),
        ("Manhattan", [8]),
    ]
    return spark.createDataFrame(rows, "borough string, location_ids array<bigint>")


def test_zone_map_first_listed_borough_wins(spark):
    got = dict(zone_borough_map(_zones(spark)).collect())
    assert got == {5: "Bronx", 6: "Queens", 7: "Bronx", 8: "Manhattan"}


def test_lookup_never_adds_rows_and_marks_unknown(spark):
    trips = _landing(spark, [{"PULocationID": 5}, {"PULocationID": 99}, {"PULocationID": None}, {"PULocationID": 1}])
    placed = place_trips(trips, zone_borough_map(_zones(spark)))
    assert placed.count() == 4
    got = sorted(r[0] for r in placed.select("PULocationBorough").collect())
    assert got == ["Bronx", "N/A", "N/A", "N/A"]


def test_zone_conflicts(spark):
    out = {r["location_id"]: r for r in zone_list_conflicts(spark, _zones(spark), max_location_id=9).collect()}
    assert out[5]["listings"] == 2 and out[5]["boroughs"] == ["Bronx", "Queens"] and out[5]["chosen"] == "Bronx"
    assert out[6]["listings"] == 2 and out[6]["boroughs"] == ["Queens"]
    assert out[1]["listings"] == 0 and out[1]["boroughs"] == [] and out[1]["chosen"] == "N/A"
    assert 7 not in out and 8 not in out
