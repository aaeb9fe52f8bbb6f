"""How many trips to expect per borough and hour of a coming month.

A borough's level, its requests a week of late, is spread over the hours of a week by the shape of
a longer time. How many weeks to take for either depends on how much noise the counts hold and how
fast demand moves, so every choice forecasts the month before, and the best one there is taken.
All work is done on counts per borough and hour, never on trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import epoch_micros, month_start, source_month
from tripwise.operators.zones import BOROUGH_ORDER

#: Weeks before the month that a borough's level may be taken from.
LEVEL_WEEKS = (4, 8)
#: Weeks before the month that the shape of a week may be taken from.
SHAPE_WEEKS = (8, 26, 52)
CHOICES = [(level, shape) for level in LEVEL_WEEKS for shape in SHAPE_WEEKS]

_HOUR = 3_600_000_000
_WEEK = 168 * _HOUR


def _week_hour(hour_start: str) -> Column:
    return F.pmod(F.floor(epoch_micros(hour_start) / F.lit(_HOUR)), F.lit(168)).cast("int")


def _choice(level: int, shape: int) -> str:
    return f"level_{level}_shape_{shape}"


def previous_month(month: str) -> str:
    months = int(month[:4]) * 12 + int(month[5:]) - 2
    return f"{months // 12:04d}-{months % 12 + 1:02d}"


def time_needed(month: str) -> tuple[Column, Column]:
    """When the requests begin and end that a month's forecast, its trial and its report need."""
    weeks = F.expr(f"interval {7 * max(*LEVEL_WEEKS, *SHAPE_WEEKS)} days")
    return month_start(F.lit(previous_month(month))) - weeks, month_start(F.lit(month)) + F.expr("interval 1 month")


def hourly_requests(placed: DataFrame) -> DataFrame:
    """Requests per file month, borough and hour, of trips with PULocationBorough."""
    return placed.groupBy(
        source_month("source_file").alias("source_month"),
        "PULocationBorough",
        F.timestamp_add("HOUR", F.floor(epoch_micros("request_datetime") / F.lit(_HOUR)), F.lit("1970-01-01").cast("timestamp_ntz")).alias("hour_start"),
    ).agg(F.count(F.lit(1)).alias("requests"))


def hours_of(hourly: DataFrame, month: str) -> DataFrame:
    """Every borough and hour of a month with its requests, from the files of any month."""
    first = month_start(F.lit(month))
    after = first + F.expr("interval 1 month")
    hours = F.sequence(first, after - F.expr("interval 1 hour"), F.expr("interval 1 hour"))
    grid = hourly.sparkSession.createDataFrame([(b,) for b in BOROUGH_ORDER], "PULocationBorough string").withColumn("hour_start", F.explode(hours))
    there = hourly.where((F.col("hour_start") >= first) & (F.col("hour_start") < after))
    came = there.groupBy("PULocationBorough", "hour_start").agg(F.sum("requests").alias("requests"))
    return grid.join(came, ["PULocationBorough", "hour_start"], "left").fillna(0, ["requests"])


def expected_week(hourly: DataFrame, month: str) -> DataFrame:
    """Requests to expect per borough and hour of a week, in one column for each of CHOICES, from the
    files of the months before the given one."""
    start = epoch_micros(month_start(F.lit(month)))
    past = hourly.where(F.col("source_month") < month).withColumn("ago", F.floor((start - epoch_micros("hour_start") - 1) / F.lit(_WEEK)))
    past = past.where((F.col("ago") >= 0) & (F.col("ago") < max(*LEVEL_WEEKS, *SHAPE_WEEKS)))
    spans = sorted({*LEVEL_WEEKS, *SHAPE_WEEKS})
    # Weeks without any request, such as those before the first file, say nothing about the level.
    weeks = past.agg(*(F.count_distinct(F.when(F.col("ago") < w, F.col("ago"))).alias(str(w)) for w in LEVEL_WEEKS)).first()
    counts = past.groupBy("PULocationBorough", _week_hour("hour_start").alias("week_hour")).agg(
        *(F.coalesce(F.sum(F.when(F.col("ago") < w, F.col("requests"))), F.lit(0)).alias(f"last_{w}") for w in spans)
    )
    borough = Window.partitionBy("PULocationBorough")
    totals = {w: F.sum(f"last_{w}").over(borough) for w in spans}
    return counts.select(
        "PULocationBorough",
        "week_hour",
        *(
            F.coalesce(
                totals[level] / F.lit(float(max(weeks[str(level)], 1))) * F.col(f"last_{shape}") / F.nullif(totals[shape], F.lit(0)), F.lit(0.0)
            ).alias(_choice(level, shape))
            for level, shape in CHOICES
        ),
    )


def forecast_hours(hourly: DataFrame, month: str, landed: bool = True) -> DataFrame:
    """Every borough and hour of the month with requests and forecast.

    hourly comes from hourly_requests and is read several times. Only files of months before the given
    one shape the forecast; without any it is 0. Requests are NULL where no file of the month has landed yet."""

    def forecasts(of: str, hours: DataFrame) -> DataFrame:
        keys = ["PULocationBorough", "week_hour"]
        joined = hours.withColumn("week_hour", _week_hour("hour_start")).join(expected_week(hourly, of), keys, "left")
        return joined.fillna(0.0, [_choice(*c) for c in CHOICES])

    known = hourly.where(F.col("source_month") < month)
    trial = previous_month(month)
    missed = {_choice(*c): F.avg((F.col(_choice(*c)) - F.col("requests")) ** 2) for c in CHOICES}
    errors = forecasts(trial, hours_of(known, trial)).agg(*(error.alias(name) for name, error in missed.items())).first()
    best = min(CHOICES, key=lambda c: errors[_choice(*c)])
    return forecasts(month, hours_of(hourly, month)).select(
        "PULocationBorough", "hour_start", F.when(F.lit(landed), F.col("requests")).alias("requests"), F.col(_choice(*best)).alias("forecast")
    )
