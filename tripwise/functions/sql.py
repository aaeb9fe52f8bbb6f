"""The trip rules as SQL functions, for callers who write Spark SQL.

Registered as temporary SQL functions (bodies are SQL expressions, so they are inlined into the
plan and compiled with the rest of the query, unlike Python UDFs)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripwise.functions.columns import COMPANY_BY_LICENSE

_DEFINITIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION day_type(day_of_week INT) RETURNS STRING "
    "RETURN CASE WHEN day_of_week BETWEEN 2 AND 6 THEN 'Weekday' ELSE 'Weekend' END",
    "CREATE OR REPLACE TEMPORARY FUNCTION fee_flag(fee DOUBLE) RETURNS STRING "
    "RETURN CASE WHEN fee > 0 THEN 'Y' ELSE 'N' END",
    "CREATE OR REPLACE TEMPORARY FUNCTION good_tip_label(tips DOUBLE, fare DOUBLE) RETURNS DOUBLE "
    "RETURN CASE WHEN tips >= fare * 0.2D THEN 1.0D ELSE 0.0D END",
]


def _company_definition() -> str:
    cases = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in COMPANY_BY_LICENSE.items())
    return (
        "CREATE OR REPLACE TEMPORARY FUNCTION company_name(code STRING) RETURNS STRING "
        f"RETURN CASE code {cases} ELSE 'N/A' END"
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Create day_type, fee_flag, good_tip_label and company_name for this session."""
    for statement in [*_DEFINITIONS, _company_definition()]:
        spark.sql(statement)
