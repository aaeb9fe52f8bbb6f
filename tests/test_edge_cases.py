import pytest
from pyspark.ml import Pipeline

from tripwise.model.encoding import feature_stages
from tripwise.operators.reports import category_index, correlation_matrix


def test_correlation_of_scaled_negated_and_constant_columns(spark):
    cols = ["x", "double_x", "minus_x", "constant"]
    rows = [(float(v), 2.0 * v, -float(v), 3.0) for v in [1, 2, 4, 7]] + [(None, 1.0, 1.0, 3.0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    r = {(row.x, row.y): row.r for row in correlation_matrix(df, cols).collect()}
    assert r[("x", "double_x")] == pytest.approx(1.0)
    assert r[("x", "minus_x")] == pytest.approx(-1.0)
    assert r[("x", "constant")] is None and r[("constant", "x")] is None
    assert r[("constant", "constant")] == 1.0
    assert len(r) == 16


def test_index_ties_go_to_the_smaller_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "shared_match_flag string")
    got = {r.value: r.category for r in category_index(df, ["shared_match_flag"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def _trusted_like(spark, years):
    cols = (
        "shared_match_flag string, congestion_surcharge_flag string, tolls_flag string, airport_fee_flag string, "
        "hvfhs_company string, PULocationBorough string, DOLocationBorough string, day_type string, "
        "day_of_month int, month int, year int, request_hour int, trip_miles double, trip_time double, "
        "base_passenger_fare double, wait_minutes double, label double"
    )
    return spark.createDataFrame(
        [("N", "Y", "N", "N", "Uber", "Queens", "Bronx", "Weekday", 3, 1, y, 8, 1.0, 5.0, 10.0, 2.0, 0.0) for y in years],
        cols,
    )


def test_unseen_year_sets_no_slot(spark):
    *encoders, _ = feature_stages()
    fitted = Pipeline(stages=encoders).fit(_trusted_like(spark, [2020, 2020]))
    out = {r.year: r.year_vector for r in fitted.transform(_trusted_like(spark, [2020, 2023])).collect()}
    assert out[2020].size == 2021 and list(out[2020].indices) == [2020]
    assert out[2023].size == 2021 and out[2023].numNonzeros() == 0


def test_company_without_waits_keeps_its_trips(spark):
    from tripwise.operators.reports import wait_time_by_company

    rows = [("Uber", 1.0), ("Uber", 3.0), ("Uber", -2.0), ("Via", None), ("Via", float("nan"))]
    df = spark.createDataFrame(rows, "hvfhs_company string, wait_minutes double")
    got = {r.hvfhs_company: r for r in wait_time_by_company(df).collect()}
    assert (got["Uber"].trips, got["Uber"].median_wait_minutes, got["Uber"].negative_waits) == (3, 1.0, 1)
    assert got["Uber"].mean_wait_minutes == pytest.approx(2.0 / 3.0)
    assert (got["Via"].trips, got["Via"].median_wait_minutes, got["Via"].mean_wait_minutes) == (2, None, None)
