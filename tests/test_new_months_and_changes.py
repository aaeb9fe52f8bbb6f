"""Adding single months, what a re-landed file changed, and how columns go with the label."""

import datetime
from tripwise.operators.reports import tip_association
from tripwise.plans import etl, inputs, landing
from tripwise.schema import LANDING_COLUMNS
from tripwise.sources.datasets import read_dataset


def _rows(df):
    return sorted(map(str, df.collect()))


def test_months_added_one_by_one_stay_apart(spark, small_dir, tmp_path):
    run = str(tmp_path)
    months = ["2020-06", "2019-03"]
    added = [_rows(landing.new_month_etl(spark, small_dir, m, run)) for m in months]
    trusted = inputs.trusted(spark, small_dir)
    assert added == [_rows(inputs.in_month(trusted, m)) for m in months]
    assert added[0] and added[1]
    files = sorted((p, p.stat().st_mtime_ns) for p in tmp_path.rglob("*.parquet"))
    assert _rows(landing.new_month_etl(spark, small_dir, months[0], run)) == added[0]
    assert sorted((p, p.stat().st_mtime_ns) for p in tmp_path.rglob("*.parquet")) == files
    nothing = landing.new_month_etl(spark, small_dir, "1999-01", str(tmp_path / "other"))
    assert nothing.count() == 0 and nothing.columns == trusted.columns[: len(nothing.columns)]


def test_stopped_monthly_job_goes_on_in_its_folder(spark, small_dir, tmp_path, monkeypatch):
    run, written = str(tmp_path), []
    marker = etl.write_marker

    def stops(session, path):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.append(path)
        marker(session, path)

    monkeypatch.setattr(etl, "write_marker", stops)
    try:
        landing.monthly_etl(spark, small_dir, run, months_per_batch=24)
    except RuntimeError:
        pass
    assert len(written) == 2
    monkeypatch.setattr(etl, "write_marker", marker)
    counts = landing.monthly_etl(spark, small_dir, run, months_per_batch=24).collect()
    assert sum(r["trusted_rows"] for r in counts) == inputs.trusted(spark, small_dir).count()
    assert _rows(read_dataset(spark, f"{run}/cleaned", LANDING_COLUMNS)) == _rows(inputs.cleaned(spark, small_dir).select(*LANDING_COLUMNS))


def test_association_with_the_label(spark):
    rows = [("a", None, "x", 1.0), ("a", None, "x", 1.0), ("b", None, "x", 0.0), ("b", None, None, 0.0)]
    found = tip_association(spark.createDataFrame(rows, "c string, none string, one string, label double"), ["c", "none", "one"])
    got = {r["column_name"]: (r["rows"], r["categories"], r["chi2"], r["cramers_v"]) for r in found.collect()}
    assert got == {"c": (4, 2, 4.0, 1.0), "none": (0, 0, None, None), "one": (3, 1, None, None)}


def test_named_datasets_get_the_month_and_are_listed_in_place(spark, small_dir, tmp_path):
    cleaned, trusted = f"{tmp_path}/a/cleaned", f"{tmp_path}/b/trusted"
    rows = landing.new_month_etl(spark, small_dir, "2020-06", cleaned_uri=cleaned, trusted_uri=trusted)
    assert _rows(rows) == _rows(inputs.in_month(inputs.trusted(spark, small_dir), "2020-06"))
    before = sorted(tmp_path.rglob("*"))
    files = landing.file_manifest(spark, small_dir, cleaned).collect()
    assert files and {r["source_month"] for r in files} == {"2020-06"}
    assert sorted(tmp_path.rglob("*")) == before
