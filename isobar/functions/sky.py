"""Sky-cover code labels.

Codes 0-19 are the ISD sky-cover codes.  The reports use the underscore
labels; a second, spaced spelling is used for display.  Any other code is
'Not_valid' and a NULL code stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Report labels of sky-cover codes 0 to 19, in code order, spelled exactly as the reports name their columns.
SKY_LABELS = [
    "None", "One_okta", "Two_okta", "three_okta", "foru_okta", "five_okta", "six_okta",
    "seven_okta", "eight_okta", "Sky_obscured", "Partial_obscuration", "Thin_scattered",
    "Scattered", "Dark_scattered", "Thin_broken", "Broken", "Dark_broken", "Thin_overcast",
    "Overcast", "Dark_overcast",
]

# Display labels of sky-cover codes 0 to 19, in code order, with single spaces.
SKY_LABELS_SPACED = [
    "None", "One okta", "Two okta", "three okta", "foru okta", "five okta", "six okta",
    "seven okta", "eight okta", "Sky obscured", "Partial obscuration", "Thin scattered",
    "Scattered", "Dark scattered", "Thin broken", "Broken", "Dark broken", "Thin overcast",
    "Overcast", "Dark overcast",
]

# Label of every code outside 0-19, in both spellings.
NOT_VALID = "Not_valid"

# Name under which the report label is callable from SQL.
SQL_FUNCTION = "skyCondtnMap"


def _label(code: Column, labels: list[str]) -> Column:
    table = F.array(*[F.lit(x) for x in labels])
    return (
        F.when(code.isNull(), F.lit(None).cast("string"))
        .when(code.between(0, len(labels) - 1), F.get(table, code))
        .otherwise(F.lit(NOT_VALID))
    )


def sky_label(code: Column) -> Column:
    """Report (underscore) label of a sky-cover code column."""
    return _label(code, SKY_LABELS)


def sky_label_spaced(code: Column) -> Column:
    """Display (spaced) label of a sky-cover code column."""
    return _label(code, SKY_LABELS_SPACED)


def register_sky_label_function(spark: SparkSession, name: str = SQL_FUNCTION) -> str:
    """Register the report label as a SQL function, so SQL users call ``name(sky_condition)``.

    It is a SQL function, not a Python UDF: Spark inlines its body into the plan.
    """
    labels = ", ".join("'" + x + "'" for x in SKY_LABELS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code INT) RETURNS STRING RETURN "
        f"CASE WHEN code IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN code BETWEEN 0 AND {len(SKY_LABELS) - 1} THEN get(array({labels}), code) "
        f"ELSE '{NOT_VALID}' END"
    )
    return name
