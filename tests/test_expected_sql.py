"""Each job against its expected-result SQL, run by DuckDB over the same tables."""

import pytest

from isobar.plans import archive, climate, feed, history, reports
from tests.frames import assert_same_rows, duckdb_tables

CASES = [
    (reports.avg_temperature_by_hour, reports.AVG_TEMPERATURE_BY_HOUR_SQL),
    (reports.record_count_by_station, reports.RECORD_COUNT_BY_STATION_SQL),
    (reports.avg_wind_by_month, reports.AVG_WIND_BY_MONTH_SQL),
    (reports.temperature_by_sky_pivot, reports.TEMPERATURE_BY_SKY_PIVOT_SQL),
    (reports.pressure_by_sky_pivot, reports.PRESSURE_BY_SKY_PIVOT_SQL),
    (reports.labelled_view, reports.LABELLED_VIEW_SQL),
    (reports.sky_label_codes, reports.SKY_LABEL_SQL),
    (reports.sky_label_spaced_codes, reports.SKY_LABEL_SPACED_SQL),
    (reports.sky_lookup_join, reports.SKY_LOOKUP_JOIN_SQL),
    (history.latest_snapshot, history.LATEST_SNAPSHOT_SQL),
    (history.snapshot_row_counts, history.SNAPSHOT_ROW_COUNTS_SQL),
    (history.station_counts_by_snapshot, history.STATION_COUNTS_BY_SNAPSHOT_SQL),
    (history.invalid_timestamps, history.INVALID_TIMESTAMPS_SQL),
    (history.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    (climate.daily_station_summary, climate.DAILY_STATION_SUMMARY_SQL),
    (climate.monthly_station_climate, climate.MONTHLY_STATION_CLIMATE_SQL),
    (climate.precipitation_totals, climate.PRECIPITATION_TOTALS_SQL),
    (climate.wind_rose, climate.WIND_ROSE_SQL),
    (climate.relative_humidity, climate.RELATIVE_HUMIDITY_SQL),
    (climate.degree_days, climate.DEGREE_DAYS_SQL),
    (climate.diurnal_temperature_range, climate.DIURNAL_TEMPERATURE_RANGE_SQL),
    (climate.temperature_extremes_top_k, climate.TEMPERATURE_EXTREMES_TOP_K_SQL),
    (climate.station_rank_by_year, climate.STATION_RANK_BY_YEAR_SQL),
    (climate.hourly_temperature_anomaly, climate.HOURLY_TEMPERATURE_ANOMALY_SQL),
    (climate.rollup_record_counts, climate.ROLLUP_RECORD_COUNTS_SQL),
    (climate.sky_label_frequency, climate.SKY_LABEL_FREQUENCY_SQL),
    (climate.invalid_sky_codes, climate.INVALID_SKY_CODES_SQL),
    (climate.monthly_normals_pivot, climate.MONTHLY_NORMALS_PIVOT_SQL),
    (climate.hourly_profile_pivot, climate.HOURLY_PROFILE_PIVOT_SQL),
    (climate.station_year_coverage, climate.STATION_YEAR_COVERAGE_SQL),
    (climate.observation_gaps, climate.OBSERVATION_GAPS_SQL),
    (climate.rolling_24h_mean_temperature, climate.ROLLING_24H_MEAN_TEMPERATURE_SQL),
    (climate.pressure_tendency_3h, climate.PRESSURE_TENDENCY_3H_SQL),
    (climate.longest_dry_spell, climate.LONGEST_DRY_SPELL_SQL),
    (climate.typical_weather_year, climate.TYPICAL_WEATHER_YEAR_SQL),
    (climate.station_warming_trend, climate.STATION_WARMING_TREND_SQL),
    (archive.parse_observations, archive.PARSE_OBSERVATIONS_SQL),
    (archive.missing_value_profile, archive.MISSING_VALUE_PROFILE_SQL),
    (archive.station_from_filename, archive.STATION_FROM_FILENAME_SQL),
    (archive.station_id_collisions, archive.STATION_ID_COLLISIONS_SQL),
    (archive.file_inventory, archive.FILE_INVENTORY_SQL),
    (archive.duplicate_station_hours, archive.DUPLICATE_STATION_HOURS_SQL),
    (archive.gap_fill_temperature, archive.GAP_FILL_TEMPERATURE_SQL),
    (archive.validate_raw_lines, archive.VALIDATE_RAW_LINES_SQL),
    (feed.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    (history.dedup_latest_observations, history.DEDUP_LATEST_OBSERVATIONS_SQL),
    (history.upsert_feed_into_refined, history.UPSERT_FEED_INTO_REFINED_SQL),
    (archive.archive_file_arrivals, archive.ARCHIVE_FILE_ARRIVALS_SQL),
    (history.snapshot_station_churn, history.SNAPSHOT_STATION_CHURN_SQL),
    (archive.station_hour_consensus, archive.STATION_HOUR_CONSENSUS_SQL),
    (archive.station_hour_cleaned, archive.STATION_HOUR_CLEANED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, scale, job, sql):
    tables_dir = f"{data_root}/{scale}"
    actual = job(spark, tables_dir).toPandas()
    expected = duckdb_tables(tables_dir).execute(sql).df()
    assert_same_rows(actual, expected)
