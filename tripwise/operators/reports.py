"""Grouped counts and summaries over landing, cleaned and trusted trips.

Each is one aggregation: Spark combines partial counts on the map side before the shuffle, so a
hot key (a busy pickup zone, a dominant company) never reaches a reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import company_name, month_start, source_month
from tripwise.operators.ranking import exact_quantiles, freeze_small, quantile_sketch, quantiles_from_sketch
from tripwise.operators.zones import UNKNOWN_BOROUGH, place_trips
from tripwise.schema import CALENDAR_COLUMNS, CATEGORY_COLUMNS, CORRELATION_COLUMNS


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def finite(c: str | Column) -> Column:
    """The value with NaN read as NULL, so averages and quantiles leave it out."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def rides_by_borough(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy("PULocationBorough").agg(_trips()).orderBy("PULocationBorough")


def rides_by_month(trusted: DataFrame) -> DataFrame:
    """Trips per request month number; years are pooled."""
    return trusted.groupBy("month").agg(_trips()).orderBy("month")


def rides_by_year_month(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy("year", "month").agg(_trips()).orderBy("year", "month")


def borough_route_matrix(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy("PULocationBorough", "DOLocationBorough").agg(_trips())


def hourly_demand_profile(trusted: DataFrame) -> DataFrame:
    return trusted.groupBy("day_type", "request_hour").agg(
        _trips(),
        F.avg(finite("wait_minutes")).alias("mean_wait_minutes"),
        F.avg(finite("trip_miles")).alias("mean_trip_miles"),
    )


def monthly_kpis(labelled: DataFrame) -> DataFrame:
    """Per file month: trips, means of fare, tip, wait and distance, and the good-tip share."""
    return labelled.groupBy(source_month().alias("source_month")).agg(
        _trips(),
        F.avg(finite("base_passenger_fare")).alias("mean_fare"),
        F.avg(finite("tips")).alias("mean_tips"),
        F.avg("label").alias("good_tip_share"),
        F.avg(finite("wait_minutes")).alias("mean_wait_minutes"),
        F.avg(finite("trip_miles")).alias("mean_trip_miles"),
    )


def _good_tips(labelled: DataFrame, keys: list[str]) -> DataFrame:
    return (
        labelled.groupBy(*keys)
        .agg(_trips(), F.count_if(F.col("label") == 1.0).alias("good_tips"))
        .withColumn("good_tip_share", F.col("good_tips") / F.col("trips"))
    )


def tip_rate_by_borough(labelled: DataFrame) -> DataFrame:
    return _good_tips(labelled, ["PULocationBorough", "year", "month"])


def fee_flag_mix(labelled: DataFrame) -> DataFrame:
    return _good_tips(labelled, ["congestion_surcharge_flag", "tolls_flag", "airport_fee_flag"])


def label_balance(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy(source_month().alias("source_month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("positives"))
        .withColumn("positive_share", F.col("positives") / F.col("rows"))
    )


def wait_time_by_company(trusted: DataFrame) -> DataFrame:
    """Trips, mean and exact median wait, and negative waits per company.

    One aggregation per company gives the counts, the mean and the quantile sketch; a second pass
    ranks only the waits near each median."""
    wait = finite("wait_minutes")
    summary = freeze_small(
        trusted.groupBy("hvfhs_company").agg(
            _trips(),
            F.avg(wait).alias("mean_wait_minutes"),
            F.count_if(F.col("wait_minutes") < 0).alias("negative_waits"),
            F.count(wait).alias("total"),
            quantile_sketch(wait, [0.5]).alias("b"),
        )
    )
    waits = trusted.select("hvfhs_company", wait.alias("value")).where(F.col("value").isNotNull())
    medians = quantiles_from_sketch(
        waits, summary.where(F.col("total") > 0).select("hvfhs_company", "total", "b"), [0.5], ["hvfhs_company"]
    ).select("hvfhs_company", F.col("quantile").alias("median_wait_minutes"))
    return summary.join(medians, "hvfhs_company", "left").select(
        "hvfhs_company", "trips", "mean_wait_minutes", "median_wait_minutes", "negative_waits"
    )


def approx_wait_percentiles(trusted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of wait per company (rank error about n/accuracy)."""
    pct = F.percentile_approx(finite("wait_minutes"), [0.5, 0.9], accuracy)
    return (
        trusted.groupBy("hvfhs_company")
        .agg(_trips(), pct.alias("p"))
        .select(
            "hvfhs_company",
            "trips",
            F.col("p")[0].alias("p50_wait_minutes"),
            F.col("p")[1].alias("p90_wait_minutes"),
        )
    )


DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_miles_quantiles(cleaned: DataFrame, probs: list[float] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of trip distance per file month, as (source_month, q, value) rows."""
    pct = F.percentile_approx(finite("trip_miles"), [float(p) for p in probs], accuracy)
    return (
        cleaned.groupBy(source_month().alias("source_month"))
        .agg(pct.alias("v"))
        .select(
            "source_month",
            F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("value"))),
        )
    )


def approx_distinct_routes(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, drop-off) pairs per file month, HyperLogLog++ at rsd."""
    return (
        landing.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(source_month().alias("source_month"))
        .agg(F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("distinct_routes"))
    )


def top_routes(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent (pickup, drop-off) pairs per file month; ties by smaller ids.

    Pairs are counted first, so the ranking window sees at most one row per pair and month, and
    Spark applies the rank limit before the window's shuffle."""
    pairs = (
        cleaned.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(source_month().alias("source_month"), "PULocationID", "DOLocationID")
        .agg(_trips())
    )
    w = Window.partitionBy("source_month").orderBy(F.desc("trips"), "PULocationID", "DOLocationID")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source_month", "rank", "PULocationID", "DOLocationID", "trips")
    )


def license_company_counts(landing: DataFrame) -> DataFrame:
    return landing.groupBy(
        source_month().alias("source_month"), company_name("hvfhs_license_num").alias("hvfhs_company")
    ).agg(_trips())


def late_trip_report(landing: DataFrame) -> DataFrame:
    """Per file month: rows, rows requested before the month began, rows without a request time
    and the earliest request."""
    m = source_month()
    req = F.col("request_datetime")
    return (
        landing.select(m.alias("source_month"), req)
        .groupBy("source_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(req < month_start("source_month")).alias("late_rows"),
            F.count_if(req.isNull()).alias("null_request_rows"),
            F.min(req).alias("earliest_request"),
        )
    )


def unknown_zone_report(landing: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Per file month: rows whose pickup, drop-off or either id has no borough."""
    placed = place_trips(landing.select("source_file", "PULocationID", "DOLocationID"), zone_map)
    pu = F.col("PULocationBorough") == UNKNOWN_BOROUGH
    do = F.col("DOLocationBorough") == UNKNOWN_BOROUGH
    return placed.groupBy(source_month().alias("source_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pu).alias("unknown_pickup"),
        F.count_if(do).alias("unknown_dropoff"),
        F.count_if(pu | do).alias("unknown_either"),
    )


def category_share_by_month(trusted: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Share of each value (NULL included) of each category column per file month."""
    long = trusted.select(source_month().alias("source_month"), *columns).unpivot(
        "source_month", columns, "column_name", "value"
    )
    counts = long.groupBy("source_month", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    month_rows = Window.partitionBy("source_month", "column_name")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(month_rows))


def tip_association(labelled: DataFrame, columns: list[str] = CATEGORY_COLUMNS + CALENDAR_COLUMNS) -> DataFrame:
    """How strongly each encoded column goes with the label: Pearson's chi-square statistic and
    Cramer's V over its non-NULL rows.

    Both are NULL for a column with fewer than two values or only one label."""
    long = labelled.select("label", *(F.col(c).cast("string").alias(c) for c in columns)).unpivot(
        ["label"], columns, "column_name", "value"
    )
    good = F.sum(F.col("label").cast("double")).alias("good")
    values = long.groupBy("column_name", "value").agg(F.count("value").alias("n"), good)
    column = Window.partitionBy("column_name")
    present = F.col("value").isNotNull()
    share = F.sum(F.when(present, F.col("good"))).over(column) / F.sum("n").over(column)
    expected = F.col("n") * F.col("share")
    totals = (
        values.withColumn("share", F.when(F.sum("n").over(column) > 0, share))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.count("value").alias("categories"),
            F.sum(
                F.when(present & (F.col("share") > 0) & (F.col("share") < 1), (F.col("good") - expected) ** 2 / (expected * (1 - F.col("share"))))
            ).alias("chi2"),
        )
    )
    chi2 = F.when(F.col("categories") > 1, F.col("chi2"))
    return totals.select("column_name", "rows", "categories", chi2.alias("chi2"), F.sqrt(chi2 / F.col("rows")).alias("cramers_v"))


def category_index(labelled: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per category column, its non-NULL values by falling frequency (ties by value, byte order)
    numbered from 0: the order a frequency-ordered string indexer gives."""
    long = labelled.select(*columns).unpivot([], columns, "column_name", "value")
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.withColumn("category", (F.row_number().over(w) - 1).cast("int"))


def correlation_matrix(trusted: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlations of every pair of columns as (x, y, r) rows, in one aggregation pass.

    Rows with NULL or NaN in any column are left out. r is 1.0 on the diagonal; elsewhere NULL
    when a column is constant or fewer than two rows remain."""
    complete = trusted.select(*[F.col(c).cast("double").alias(c) for c in columns]).where(
        " AND ".join(f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)" for c in columns)
    )
    aggs = [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i + 1, len(columns)):
            aggs.append(F.covar_samp(a, columns[j]).alias(f"cv_{i}_{j}"))
    stats = complete.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i == j:
                r = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                denom = F.col(f"sd_{lo}") * F.col(f"sd_{hi}")
                raw = F.when(denom > 0, F.try_divide(F.col(f"cv_{lo}_{hi}"), denom))
                # least/greatest skip NULLs, so clamp only defined values.
                r = F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r")))
    return stats.select(F.inline(F.array(*cells)))


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A few rows to look at before a write; with order_by the choice is repeatable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def fare_outlier_report(landing: DataFrame, whis: float = 3.0) -> DataFrame:
    """Per file month: rows, missing and non-positive base fares, and fares far above the month's
    typical range (above q3 + whis * iqr of the month's positive fares, quartiles exact).

    The counts and the quartile sketch come from one aggregation; a second pass ranks the fares
    near each quartile and a third counts the fares above the fence."""
    month = source_month().alias("source_month")
    fares = landing.select(month, finite("base_passenger_fare").alias("fare"))
    positive = F.when(F.col("fare") > 0, F.col("fare"))
    summary = freeze_small(
        fares.groupBy("source_month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("fare").isNull()).alias("missing_fares"),
            F.count_if(F.col("fare") <= 0).alias("non_positive_fares"),
            F.count(positive).alias("total"),
            quantile_sketch(positive, [0.25, 0.75]).alias("b"),
        )
    )
    values = fares.select("source_month", positive.alias("value")).where(F.col("value").isNotNull())
    quarts = (
        quantiles_from_sketch(
            values, summary.where(F.col("total") > 0).select("source_month", "total", "b"), [0.25, 0.75], ["source_month"]
        )
        .groupBy("source_month")
        .agg(
            F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
            F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"),
        )
        .withColumn("upper_fence", F.col("q3") + whis * (F.col("q3") - F.col("q1")))
    )
    fences = freeze_small(quarts)
    above = (
        fares.join(fences.select("source_month", "upper_fence"), "source_month", "inner")
        .groupBy("source_month")
        .agg(F.count_if(F.col("fare") > F.col("upper_fence")).alias("above_fence"))
    )
    return (
        summary.join(fences, "source_month", "left")
        .join(above, "source_month", "left")
        .select(
            "source_month",
            "rows",
            "missing_fares",
            "non_positive_fares",
            "q1",
            "q3",
            "upper_fence",
            F.coalesce("above_fence", F.lit(0)).alias("above_fence"),
        )
    )


def zone_demand_by_hour(cleaned: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Trips per pickup location and request hour among trips placed in both boroughs: the input
    of a demand heat map. A busy pickup zone is combined on the map side like any other."""
    placed = place_trips(cleaned.select("PULocationID", "DOLocationID", "request_datetime"), zone_map, keep_unplaced=False)
    return placed.groupBy(
        "PULocationID", "PULocationBorough", F.hour("request_datetime").alias("request_hour")
    ).agg(_trips())


def calibration_table(scored: DataFrame, bins: int = 10, probability: str = "probability") -> DataFrame:
    """Scored rows in equal-width probability bins: rows, mean predicted probability and the
    observed share of label 1.0, to check whether predicted probabilities can be read as rates."""
    b = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(probability).alias("mean_probability"),
            F.avg((F.col("label") == 1.0).cast("double")).alias("observed_share"),
        )
        .withColumn("bin_low", F.col("bin") / F.lit(float(bins)))
        .withColumn("bin_high", (F.col("bin") + 1) / F.lit(float(bins)))
        .select("bin", "bin_low", "bin_high", "rows", "mean_probability", "observed_share")
    )
