"""Publishing the snapshot root as a partitioned catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.schema import OBS_COLUMNS, RUN_DATE

DEFAULT_DATABASE = "weather_db"
DEFAULT_TABLE = "weather_details"


def register_weather_table(
    spark: SparkSession,
    root: str,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Create ``database.table`` over ``root`` if absent, register its partitions, return its rows.

    The table is an external Parquet table partitioned by ``as_of_date``.  An
    existing table keeps its location.  The catalog's partitions are synced
    with the directories present now (new ones added, removed ones dropped),
    so call this again after every snapshot write.  Names are used
    qualified; the session's current database is left alone.
    """
    name = f"`{database}`.`{table}`"
    cols = ", ".join(f"`{c}` INT" for c in OBS_COLUMNS)
    location = root.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{RUN_DATE}` STRING) "
        f"USING parquet PARTITIONED BY (`{RUN_DATE}`) LOCATION '{location}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(f"{database}.{table}")
