import pytest

from isobar.operators.reconciliation import compared_hours, discrepancies, hours_by_station_year
from isobar.plans.feed import DISCREPANCIES_SQL, FEED_ARCHIVE_RECONCILIATION_SQL, feed_archive_reconciliation
from isobar.schema import OBS_SCHEMA
from tests.frames import assert_same_rows, duckdb_tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_tables(spark, request, folder, tmp_path):
    tables_dir, path = request.getfixturevalue(folder), str(tmp_path / "d")
    con = duckdb_tables(tables_dir)
    for _ in range(2):
        found = feed_archive_reconciliation(spark, tables_dir, path)
    assert_same_rows(found.toPandas(), con.execute(FEED_ARCHIVE_RECONCILIATION_SQL).df())
    assert_same_rows(spark.read.parquet(path).toPandas(), con.execute(DISCREPANCIES_SQL).df())


def observations(spark, *rows):
    """Made-up readings of (station, year, hour, temperature)."""
    return spark.createDataFrame([(s, y, 2 if h > 23 else 1, 30 if h > 23 else 1, h % 24, t, -9999, 1, 1, 1, 1, 1, 1)
                                  for s, y, h, t in rows], OBS_SCHEMA)


def test_each_kind_of_hour(spark):
    archive = observations(spark, (1, 2020, 0, 5), (1, 2020, 0, 6), (1, 2020, 1, 5), (1, 2020, 2, 5), (1, 2020, 2, 5),
                           (1, 2020, 24, 5), (1, 2019, 3, 5), (2, 2020, 3, 5))
    feed = observations(spark, (1, 2020, 0, 6), (1, 2020, 0, 7), (1, 2020, 1, 4), (1, 2020, 4, 5), (1, 2020, 4, 5),
                        (1, 2020, 24, 5), (3, 2020, 3, 5))
    hours = compared_hours(archive, feed)
    counts = hours_by_station_year(hours)
    assert {tuple(r) for r in counts.collect()} == {
        (1, 2020, 3, 3, 2, 1), (1, 2019, 1, 0, 0, 0), (2, 2020, 1, 0, 0, 0), (3, 2020, 0, 1, 0, 0)}
    assert {(r.stationNumber, r.hour, r.problem) for r in discrepancies(hours, counts).collect()} == {
        (1, 1, "conflict"), (1, 2, "missing_in_feed"), (1, 4, "missing_in_archive")}


def test_empty_sources(spark):
    none = observations(spark, (1, 2020, 1, 1)).limit(0)
    hours = compared_hours(none, none)
    assert hours_by_station_year(hours).count() == 0 == discrepancies(hours, hours_by_station_year(hours)).count()
