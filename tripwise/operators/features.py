"""Cleaned to trusted, and trusted to labelled."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripwise.functions import (
    company_name,
    day_of_month,
    day_type,
    fee_flag,
    good_tip_label,
    request_hour,
    request_month,
    request_year,
    tip_threshold,
    wait_minutes,
)
from tripwise.operators.zones import place_trips
from tripwise.schema import LABELLED_COLUMNS, TRUSTED_COLUMNS


def derive_features(placed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Fee flags, company, calendar fields of the request (as wall clock) and passenger wait,
    then only the trusted columns and those named in more. Narrow: no shuffle."""
    req = "request_datetime"
    return placed.withColumns(
        {
            "congestion_surcharge_flag": fee_flag("congestion_surcharge"),
            "tolls_flag": fee_flag("tolls"),
            "airport_fee_flag": fee_flag("airport_fee"),
            "hvfhs_company": company_name("hvfhs_license_num"),
            "day_of_month": day_of_month(req),
            "day_type": day_type(req),
            "month": request_month(req),
            "year": request_year(req),
            "request_hour": request_hour(req),
            "wait_minutes": wait_minutes("request_datetime", "on_scene_datetime"),
        }
    ).select(*TRUSTED_COLUMNS, *more)


def trip_features(cleaned: DataFrame, zone_map: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Place pickups and drop-offs, drop trips that cannot be placed, derive the features.

    Both lookups are broadcast joins against the resolved zone map, so trips are never shuffled
    and a hot location (one pickup zone may hold a large share of all trips) costs nothing extra.
    The columns of cleaned that more names are kept beside the features."""
    return derive_features(place_trips(cleaned, zone_map, keep_unplaced=False), more)


def label_trips(trusted: DataFrame, rate: float = 0.20) -> DataFrame:
    """Add label20 (the good-tip threshold) and label (1.0 when the tip reaches it)."""
    return trusted.withColumns(
        {
            "label20": tip_threshold("base_passenger_fare", rate),
            "label": good_tip_label("tips", "base_passenger_fare", rate),
        }
    ).select(*LABELLED_COLUMNS)
