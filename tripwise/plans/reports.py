"""Report jobs over trusted, labelled and landing trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import source_month
from tripwise.operators import copies, evaluation, forecast, kpis, reports
from tripwise.operators.zones import place_borough, zone_lookup
from tripwise.operators.zones import zone_list_conflicts as _zone_list_conflicts
from tripwise.plans import inputs
from tripwise.sources.trips import read_zones
from tripwise.storage import checkpointed


def rides_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid trips start in each borough, from landed files through cleaning and
    features."""
    return reports.rides_by_borough(inputs.trusted(spark, data_dir))


def rides_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips per request month number, years pooled."""
    return reports.rides_by_month(inputs.trusted(spark, data_dir))


def rides_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips per calendar year and month of request."""
    return reports.rides_by_year_month(inputs.trusted(spark, data_dir))


def borough_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips per pickup and drop-off borough pair."""
    return reports.borough_route_matrix(inputs.trusted(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean wait and mean distance per day type and request hour."""
    return reports.hourly_demand_profile(inputs.trusted(spark, data_dir))


def forecast_borough_demand(spark: SparkSession, data_dir: str, month: str = "2023-01") -> DataFrame:
    """Requests to expect in every borough and hour of a month, beside those that came.

    Takes the latest copy of every file and each distinct row once. Requests count whether or not
    cleaning keeps their trips."""
    first, last = forecast.time_needed(month)
    latest = copies.keep_latest_copies(inputs.landing(spark, data_dir))
    distinct = latest.where((F.col("request_datetime") >= first) & (F.col("request_datetime") < last)).dropDuplicates()
    placed = place_borough(distinct, zone_lookup(inputs.zone_map(spark, data_dir)), "PULocationID", "PULocationBorough", keep_unplaced=False)
    files = copies.latest_copies(inputs.landing(spark, data_dir)).where(source_month("source_file") == month)
    return forecast.forecast_hours(checkpointed(forecast.hourly_requests(placed)), month, landed=not files.isEmpty())


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month: trusted trips, mean fare, tip, wait and distance, and good-tip share."""
    return reports.monthly_kpis(inputs.labelled(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly key figures by file month, company and pickup borough, with every subtotal."""
    return kpis.kpi_cube(inputs.labelled(spark, data_dir), source_month())


def tip_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, good tips and good-tip share per pickup borough, request year and month."""
    return reports.tip_rate_by_borough(inputs.labelled(spark, data_dir))


def fee_flag_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and good-tip share per combination of congestion, toll and airport fee flags."""
    return reports.fee_flag_mix(inputs.labelled(spark, data_dir))


def wait_time_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean and exact median wait, and negative waits per company."""
    return reports.wait_time_by_company(inputs.trusted(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of passenger wait per company, with exact trip counts."""
    return reports.approx_wait_percentiles(inputs.trusted(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive share of the labelled 2020 trips per file month."""
    return reports.label_balance(inputs.labelled_training_year(spark, data_dir))


def approx_miles_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of trip distance per file month from the cleaned rows."""
    return reports.approx_miles_quantiles(inputs.cleaned(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pickup-to-drop-off pairs per file month (HyperLogLog, within a few percent)."""
    return reports.approx_distinct_routes(inputs.landing(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent pickup-to-drop-off location pairs of each file month."""
    return reports.top_routes(inputs.cleaned(spark, data_dir))


def license_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trips per file month and company; unknown licence codes count as N/A."""
    return reports.license_company_counts(inputs.landing(spark, data_dir))


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month: rows requested before the month began, rows without a request time, earliest request."""
    return reports.late_trip_report(inputs.landing(spark, data_dir))


def unknown_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month, landed rows whose pickup, drop-off or either location has no borough."""
    return reports.unknown_zone_report(inputs.landing(spark, data_dir), inputs.zone_map(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every value of the eight model categories per file month, to watch for drift."""
    return reports.category_share_by_month(inputs.trusted(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index of the eight model categories over the labelled 2020 trips."""
    return reports.category_index(inputs.labelled_training_year(spark, data_dir))


def tip_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each encoded model column goes with good tips, over the labelled 2020 trips."""
    return reports.tip_association(inputs.labelled_training_year(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of distance, duration, fare, tip, calendar fields and wait, long form."""
    return reports.correlation_matrix(inputs.trusted(spark, data_dir))


def zone_borough_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One borough per listed location id, first listed borough winning."""
    return inputs.zone_map(spark, data_dir)


def zone_list_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids listed more than once across the borough lists, or never."""
    return _zone_list_conflicts(spark, read_zones(spark, data_dir))


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.stand_in_scores(inputs.labelled_training_year(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the fixed stand-in scores over the labelled 2020 trips."""
    return evaluation.confusion_matrix(_stand_in(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and majority share of the stand-in predictions."""
    return evaluation.classification_metrics(_stand_in(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the fixed stand-in scores over the labelled 2020 trips."""
    return evaluation.area_under_roc(_stand_in(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC points of the stand-in scores, one per distinct score by falling score."""
    return evaluation.roc_curve(_stand_in(spark, data_dir))


def fare_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month, missing, non-positive and far-out base fares of the landing rows."""
    return reports.fare_outlier_report(inputs.landing(spark, data_dir))


def zone_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup location and request hour among trips placed in both boroughs."""
    return reports.zone_demand_by_hour(inputs.cleaned(spark, data_dir), inputs.zone_map(spark, data_dir))
