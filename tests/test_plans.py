"""Plan shape: the trip path stays JVM-side, never shuffles trips, and pushes filters to the scan."""

from tripwise.plans import inputs


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_features_do_not_shuffle_trips(spark, small_dir):
    plan = _plan(inputs.trusted(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only exchanges are the broadcasts of the zone lookup (and the tiny zone aggregation).
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "location_id" in line
    assert "BroadcastHashJoin" in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(inputs.cleaned(spark, small_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for f in ("request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"):
        assert f"IsNotNull({f})" in pushed
    assert "LessThanOrEqual(trip_miles,15.0)" in pushed


def test_report_reads_only_needed_columns(spark, small_dir):
    from tripwise.operators.reports import license_company_counts

    plan = _plan(license_company_counts(inputs.landing(spark, small_dir)))
    assert "ReadSchema: struct<hvfhs_license_num:string,source_file:string>" in plan
