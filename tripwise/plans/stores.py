"""Jobs that keep small stored results current as files land.

Called with the run_dir of an earlier run, a job reads only what has landed since. Without one it
starts a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import good_tip_label, source_month
from tripwise.operators import cleaning, copies, features
from tripwise.operators.joins import broadcast_if_small
from tripwise.operators.kpis import SUM_COLUMNS, add_up, kpi_means, kpi_sums
from tripwise.operators.route_sketches import distinct_routes_by_span, monthly_sketches
from tripwise.plans import inputs
from tripwise.schema import MONTH_PARTITION
from tripwise.sources.datasets import read_dataset, replace_months
from tripwise.storage import list_child_names, new_run_dir, path_exists


def _versions(spark: SparkSession, store_uri: str) -> list[str]:
    return [name for name in list_child_names(spark, store_uri) if name.startswith("version-")]


def stored_kpi_sums(spark: SparkSession, store_uri: str) -> DataFrame | None:
    """The key figures' sums per landed file, with the landing time of the copy they describe, from the
    latest version that was written to its end."""
    for name in reversed(_versions(spark, store_uri)):
        if path_exists(spark, f"{store_uri}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{store_uri}/{name}")
    return None


def apply_new_copies(spark: SparkSession, landing: DataFrame, zone_map: DataFrame, store_uri: str) -> None:
    """Bring the stored sums up to date with the landed copies.

    A file's first copy adds its trips. Each later copy adds and takes back only the rows that differ
    from the copy before it. Copies older than the one the store describes change nothing. Files
    without a new copy are not read. The new sums are a new version of the store, one row per file, so
    a run that stops half-way leaves the last version in force and is simply repeated."""
    stored = stored_kpi_sums(spark, store_uri)
    landed = copies.file_copies(landing).select("source_file", "landed_at")
    if stored is None:
        new = landed.withColumn("applied_at", F.lit(None).cast("timestamp_ntz"))
    else:
        applied = stored.select("source_file", F.col("landed_at").alias("applied_at"))
        latest = landed.groupBy("source_file").agg(F.max("landed_at").alias("latest"))
        behind = latest.join(applied, "source_file", "left").where("applied_at IS NULL OR latest > applied_at")
        new = landed.join(behind.drop("latest"), "source_file").where("applied_at IS NULL OR landed_at >= applied_at")
        if new.isEmpty():
            return
    new = broadcast_if_small(new)
    first = new.where("applied_at IS NULL").groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    added = landing.join(F.broadcast(first), ["source_file", "landed_at"], "left_semi").withColumn("times", F.lit(1).cast("long"))
    changes = copies.restatement_changes(landing.join(new, ["source_file", "landed_at"], "left_semi"))
    changed = changes.withColumn("times", F.when(F.col("change") == "added", F.col("row_count")).otherwise(-F.col("row_count")))
    signed = added.unionByName(changed.select(*added.columns))
    trusted = features.trip_features(cleaning.clean_trips(signed), zone_map, ("times",))
    labelled = trusted.withColumn("label", good_tip_label("tips", "base_passenger_fare"))
    sums = kpi_sums(labelled, ["source_file"], F.col("times"))
    if stored is not None:
        sums = sums.unionByName(stored.select("source_file", *SUM_COLUMNS))
    described = new.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    if stored is not None:
        kept = stored.join(described, "source_file", "left_anti").select("source_file", "landed_at")
        described = described.unionByName(kept)
    number = len(_versions(spark, store_uri)) + 1
    described.join(add_up(sums, ["source_file"]), "source_file", "left").fillna(0, SUM_COLUMNS).coalesce(1).write.parquet(
        f"{store_uri}/version-{number:08d}"
    )


def incremental_monthly_kpis(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Monthly key figures over the latest copy of every file, kept current from changed rows alone."""
    store = f"{run_dir or new_run_dir(spark, 'incremental_monthly_kpis')}/kpis"
    apply_new_copies(spark, inputs.landing(spark, data_dir), inputs.zone_map(spark, data_dir), store)
    files = stored_kpi_sums(spark, store).withColumn(MONTH_PARTITION, source_month())
    latest = files.groupBy(MONTH_PARTITION).agg(F.max("landed_at").alias("landed_at"))
    months = kpi_means(add_up(files, [MONTH_PARTITION]), [MONTH_PARTITION]).join(latest, MONTH_PARTITION)
    return months.select(MONTH_PARTITION, "landed_at", *(c for c in months.columns if c not in (MONTH_PARTITION, "landed_at")))


def route_sketch_store(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Estimated distinct routes of every span of months, from one stored sketch per month.

    Only months that are new, or of which another copy has landed, are read and written."""
    store = f"{run_dir or new_run_dir(spark, 'route_sketch_store')}/sketches"
    landing = inputs.landing(spark, data_dir)
    schema = monthly_sketches(landing).drop(MONTH_PARTITION).schema
    known = read_dataset(spark, store, [MONTH_PARTITION, "landed_at", "rows"], schema=schema)
    landed = landing.groupBy(source_month().alias(MONTH_PARTITION)).agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    # At most as many rows as there are file months.
    months = [r[0] for r in landed.join(known, [MONTH_PARTITION, "landed_at", "rows"], "left_anti").collect()]
    if months:
        replace_months(monthly_sketches(landing.where(source_month().isin(months))), store)
    return distinct_routes_by_span(read_dataset(spark, store, schema=schema))
