"""Scalar column functions of the trip data model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ride-hailing licence codes and the company each stands for. Codes are compared exactly:
# case and white space matter, and any other code is not a known company.
COMPANY_BY_LICENSE = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}
UNKNOWN = "N/A"

_MICROS_PER_SECOND = 1_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_month(c: str | Column = "source_file") -> Column:
    """The YYYY-MM in a landed file's name, NULL when the name holds none."""
    return F.nullif(F.regexp_extract(_col(c), r"(\d{4}-\d{2})", 1), F.lit(""))


def month_start(month: str | Column) -> Column:
    """Midnight on the first day of a YYYY-MM month, as a wall-clock timestamp."""
    return F.to_timestamp_ntz(F.concat(_col(month), F.lit("-01 00:00:00")))


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """True when a value is missing: NULL, or NaN in a floating column. Blank strings are values."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def trip_minutes(seconds: str | Column) -> Column:
    """Trip seconds as unrounded minutes."""
    return _col(seconds).cast(T.DoubleType()) / F.lit(60.0)


def fee_flag(fee: str | Column) -> Column:
    """'Y' when a fee is above 0, else 'N'. NULL, zero and negatives give 'N'; NaN orders above
    every number in Spark and so gives 'Y'."""
    return F.when(_col(fee) > 0, F.lit("Y")).otherwise(F.lit("N"))


def company_name(license_num: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """Company of a licence code; unknown codes and NULL give 'N/A'."""
    mapping = COMPANY_BY_LICENSE if mapping is None else mapping
    col = _col(license_num)
    expr = None
    for code, name in mapping.items():
        expr = (F.when(col == code, F.lit(name)) if expr is None else expr.when(col == code, F.lit(name)))
    return F.lit(UNKNOWN) if expr is None else expr.otherwise(F.lit(UNKNOWN))


def request_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(_col(ts))


def day_of_week(ts: str | Column) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(ts))


def request_month(ts: str | Column) -> Column:
    return F.month(_col(ts))


def request_year(ts: str | Column) -> Column:
    return F.year(_col(ts))


def request_time(ts: str | Column) -> Column:
    """Time of day as text (HH:mm:ss with any fractional seconds)."""
    return F.get(F.split(_col(ts).cast("string"), " "), 1)


def request_hour(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def day_type(ts: str | Column) -> Column:
    """'Weekday' for Monday to Friday, else 'Weekend' (NULL included)."""
    return F.when(day_of_week(ts).between(2, 6), F.lit("Weekday")).otherwise(F.lit("Weekend"))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00.

    Taken from the parts of the time, as a difference of timestamps shifts hours that the session's
    time zone skips in spring."""
    at = _col(ts).cast(T.TimestampNTZType())
    days = F.datediff(at.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (days * 24 + F.hour(at)) * 60 + F.minute(at)
    return minutes * (60 * _MICROS_PER_SECOND) + (F.extract(F.lit("SECOND"), at) * _MICROS_PER_SECOND).cast("long")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds of a wall-clock timestamp since 1970-01-01 00:00, cut toward the past.

    Computed from the micro count with integer arithmetic, so it needs no session time zone and
    loses no precision."""
    micros = epoch_micros(ts)
    whole = micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND))
    # whole is a multiple of a million, so the division is exact.
    return (whole / F.lit(_MICROS_PER_SECOND)).cast(T.LongType())


def wait_seconds(request: str | Column, on_scene: str | Column) -> Column:
    """Driver arrival minus request, each first cut to whole seconds. Negative waits are kept."""
    return epoch_seconds(on_scene) - epoch_seconds(request)


def wait_minutes(request: str | Column, on_scene: str | Column) -> Column:
    """wait_seconds in unrounded minutes."""
    return wait_seconds(request, on_scene).cast(T.DoubleType()) / F.lit(60.0)


def whole_miles(miles: str | Column) -> Column:
    """Miles with NULL and NaN read as 0, truncated toward zero."""
    col = _col(miles)
    return F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0)).cast(T.LongType())


def tip_threshold(fare: str | Column, rate: float = 0.20) -> Column:
    """The tip that counts as good: rate times the base fare, in double arithmetic."""
    return _col(fare) * F.lit(float(rate))


def good_tip_label(tips: str | Column, fare: str | Column, rate: float = 0.20) -> Column:
    """1.0 when the tip reaches the threshold, else 0.0; a NULL tip or fare gives 0.0."""
    return F.when(_col(tips) >= tip_threshold(fare, rate), F.lit(1.0)).otherwise(F.lit(0.0))
