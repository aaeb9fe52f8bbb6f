"""Features from the time before a request, stored key figures and stored sketches. All trips are made up."""

import datetime as dt

import pytest
from tripwise.plans import inputs, landing, reports, stores
from tripwise.schema import LANDING_COLUMNS, LANDING_SCHEMA
from tripwise.sources.trips import TRIP_TABLES, table_path

DAY = dt.datetime(2020, 3, 1)


def _trip(**values):
    return tuple(values.get(c) for c in LANDING_COLUMNS)


def _at(hour, minute=0, micros=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute, microseconds=micros)


def _files(tmp_path):
    return {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}


def _close(got, want):
    assert [r[0] for r in got] == [r[0] for r in want]
    for g, w in zip(got, want):
        assert [x if not isinstance(x, float) else pytest.approx(x, abs=1e-9) for x in g] == list(w)


def _link(tables, folder, kept, spark):
    """A folder of tables with the landed copies that the condition keeps."""
    for table in TRIP_TABLES:
        spark.read.parquet(table_path(tables, table)).where(kept).write.mode("overwrite").parquet(table_path(str(folder), table))
    spark.read.parquet(table_path(tables, "borough_zones")).write.mode("overwrite").parquet(table_path(str(folder), "borough_zones"))


def test_key_figures_follow_the_landed_copies(spark, small_dir, tmp_path, monkeypatch):
    inventory = landing.landing_file_inventory(spark, small_dir).collect()
    again = {r["source_file"] for r in inventory if not r["is_latest"]}
    latest = max(r["landed_at"] for r in inventory if r["source_file"] in again)
    assert again
    run, early = str(tmp_path / "run"), tmp_path / "early"
    _link(small_dir, early, f"landed_at < timestamp_ntz'{latest}'", spark)
    stores.incremental_monthly_kpis(spark, str(early), run)

    # A run that stops before its version is complete changes nothing; the next one starts over.
    exists = stores.path_exists
    monkeypatch.setattr(stores, "path_exists", lambda s, p: "version-00000002" not in p and exists(s, p))
    stores.incremental_monthly_kpis(spark, small_dir, run)
    got = sorted(map(tuple, stores.incremental_monthly_kpis(spark, small_dir, run).collect()))
    fresh = sorted(map(tuple, stores.incremental_monthly_kpis(spark, small_dir).collect()))
    _close(got, fresh)
    # With nothing new, nothing is written; an older copy that comes late changes nothing either.
    before = _files(tmp_path / "run")
    assert sorted(map(tuple, stores.incremental_monthly_kpis(spark, small_dir, run).collect())) == got
    assert sorted(map(tuple, stores.incremental_monthly_kpis(spark, str(early), run).collect())) == got
    assert _files(tmp_path / "run") == before


def test_a_month_without_trips_left_disappears(spark, small_dir, tmp_path):
    def trip(landed_at, miles, month="2020-01"):
        times = dict.fromkeys(("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"), DAY)
        return _trip(**times, PULocationID=place, DOLocationID=place, trip_miles=miles, tips=1.0, base_passenger_fare=4.0, source_file=f"fhvhv_tripdata_{month}.parquet", landed_at=landed_at)

    zones = inputs.zone_map(spark, small_dir)
    place = zones.first()["location_id"]
    store = str(tmp_path / "kpis")
    first = [trip(DAY, 2.0), trip(DAY, 2.0), trip(DAY, 3.0, "2020-02")]
    stores.apply_new_copies(spark, spark.createDataFrame(first, LANDING_SCHEMA), zones, store)
    assert sorted(r["trips"] for r in stores.stored_kpi_sums(spark, store).collect()) == [1, 2]
    second = [*first, trip(_at(1), 99.0)]
    stores.apply_new_copies(spark, spark.createDataFrame(second, LANDING_SCHEMA), zones, store)
    sums = {r["source_file"][-15:-8]: (r["trips"], r["landed_at"]) for r in stores.stored_kpi_sums(spark, store).collect()}
    assert sums == {"2020-01": (0, _at(1)), "2020-02": (1, DAY)}


def test_cube_adds_up(spark, small_dir):
    cube = reports.kpi_cube(spark, small_dir).collect()
    totals = {}
    for r in cube:
        chosen = tuple(r[c] is not None for c in ("source_month", "hvfhs_company", "PULocationBorough"))
        totals[chosen] = totals.get(chosen, 0) + r["trips"]
    assert len(totals) == 8 and len(set(totals.values())) == 1
    months = sorted((r["source_month"], *tuple(r)[3:]) for r in cube if r[0] and r[1] is None and r[2] is None)
    _close(months, sorted(map(tuple, reports.monthly_kpis(spark, small_dir).collect())))


def test_routes_of_every_span_from_stored_sketches(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    routes = {}
    for m, a, b in (
        inputs.landing(spark, tables)
        .selectExpr("regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1)", "PULocationID", "DOLocationID")
        .dropna()
        .distinct()
        .collect()
    ):
        routes.setdefault(m, set()).add((a, b))
    months = sorted(routes)
    run, part = str(tmp_path / "run"), tmp_path / "part"
    _link(tables, part, f"source_file not like '%{months[-1]}%'", spark)
    stores.route_sketch_store(spark, str(part), run)
    before = _files(tmp_path / "run")
    got = {(r[0], r[1]): r[2] for r in stores.route_sketch_store(spark, tables, run).collect()}
    after = _files(tmp_path / "run")
    assert before.items() <= after.items() and {p.parent.name for p in after.keys() - before.keys()} == {f"source_month={months[-1]}"}
    assert len(got) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        seen = set()
        for last in months[i:]:
            seen |= routes[last]
            assert abs(got[first, last] - len(seen)) <= 0.05 * len(seen)
