"""Tip history, demand forecast and the comparison of tip models. Trips made by hand are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripwise.operators import forecast
from tripwise.plans import model, reports

DAY = dt.datetime(2020, 3, 1)
TRIP = "name string, PULocationID long, request_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, tips double, base_passenger_fare double"


def _at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def test_forecast_beats_the_last_week(spark, data_root):
    tables = f"{data_root}/sf0.01"
    hours = reports.forecast_borough_demand(spark, tables).collect()
    assert len(hours) == len({(r["PULocationBorough"], r["hour_start"]) for r in hours}) == 5 * 31 * 24
    assert min(r["forecast"] for r in hours) >= 0 and sum(r["requests"] for r in hours) >= 500
    week = reports.forecast_borough_demand(spark, tables, "2022-12").where("hour_start >= timestamp_ntz'2022-12-25'")
    last = {(r["PULocationBorough"], r["hour_start"].weekday(), r["hour_start"].hour): r["requests"] for r in week.collect()}
    repeated = sum((r["requests"] - last[r["PULocationBorough"], r["hour_start"].weekday(), r["hour_start"].hour]) ** 2 for r in hours)
    assert sum((r["requests"] - r["forecast"]) ** 2 for r in hours) < repeated


def test_forecast_of_a_month_without_files(spark, data_root):
    hours = reports.forecast_borough_demand(spark, f"{data_root}/sf0.001", "2023-02").collect()
    assert len(hours) == 5 * 28 * 24 and {r["requests"] for r in hours} == {None} and sum(r["forecast"] for r in hours) > 0


def test_forecast_follows_level_and_shape_of_earlier_files(spark):
    """One borough with 3 requests at noon of every day; later files change nothing."""
    noons = [dt.datetime(2021, 1, 1, 12) + dt.timedelta(days=d) for d in range(365)]
    rows = [(f"{t:%Y-%m}", "Queens", t, 3) for t in noons] + [("2021-12", "Queens", noons[300], 1000)]
    hourly = spark.createDataFrame(rows, "source_month string, PULocationBorough string, hour_start timestamp_ntz, requests long")
    got = forecast.forecast_hours(hourly, "2021-12").where("forecast > 0").collect()
    assert len(got) == 31 and {(r["PULocationBorough"], r["hour_start"].hour) for r in got} == {("Queens", 12)}
    assert all(r["forecast"] == pytest.approx(3, rel=0.15) for r in got)


def test_models_are_judged_on_the_same_rows(spark, data_root):
    table = model.compare_tip_models(spark, f"{data_root}/sf0.01").collect()
    assert sorted((r["model"], r["features"]) for r in table) == [(m, f) for m in ("logistic", "trees") for f in ("extended", "reference")]
    assert len({(r["rows"], r["positives"]) for r in table}) == 1
    assert [r["cv_auc"] for r in table if r["chosen"]] == [max(r["cv_auc"] for r in table)]


def test_added_features_keep_every_trip(spark, data_root):
    trips = model.trips_in_context(spark, f"{data_root}/sf0.001")
    counts = trips.agg(F.count("*"), F.count("recent_requests"), F.count("earlier_trips"), F.count("good_tip_share")).first()
    assert counts[0] == counts[1] == counts[2] > counts[3] > 0
