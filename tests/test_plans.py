"""Physical plans: one parse per line, pushed-down filters, broadcast of the code table, no Python rows."""

from isobar.plans import archive, climate, history, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_splits_each_line_once(spark, sf001):
    plan = plan_text(archive.parse_observations(spark, sf001))
    assert plan.count("split(") == 1


def test_station_hours_parse_each_line_once(spark, sf001):
    for job in (archive.duplicate_station_hours, archive.station_hour_consensus, archive.station_hour_cleaned):
        assert plan_text(job(spark, sf001)).count("split(") == 1, job.__name__


def test_station_hours_are_shuffled_once_into_a_set_number_of_tasks(spark, sf001):
    for job in (archive.duplicate_station_hours, archive.station_hour_consensus, archive.station_hour_cleaned):
        plan = plan_text(job(spark, sf001))
        assert plan.count("Exchange hashpartitioning(stationNumber") == 1, job.__name__
        assert "REPARTITION_BY_NUM" in plan.split("Exchange hashpartitioning(stationNumber")[1].splitlines()[0], job.__name__


def test_validation_parses_each_line_once(spark, sf001):
    plan = plan_text(archive.validate_raw_lines(spark, sf001))
    assert plan.count("split(") == 2  # one for the archive, one for the feed


def test_latest_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(history.latest_snapshot(spark, sf001))
    assert "PushedFilters: [IsNotNull(as_of_date), EqualTo(as_of_date," in plan


def test_code_table_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(reports.sky_lookup_join(spark, sf001))


def test_reports_scan_only_needed_columns(spark, sf001):
    plan = plan_text(reports.labelled_view(spark, sf001).select("stationNumber", "skyCondtn"))
    assert "ReadSchema: struct<stationNumber:int,sky_condition:int>" in plan


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = plan_text(climate.temperature_extremes_top_k(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation_in_table_jobs(spark, sf001):
    jobs = [climate.daily_station_summary, climate.rolling_24h_mean_temperature, climate.longest_dry_spell,
            reports.pressure_by_sky_pivot, archive.gap_fill_temperature, history.snapshot_diff]
    for job in jobs:
        plan = plan_text(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_latest_snapshot_prunes_partitions_of_a_root(spark, sf001, tmp_path):
    from isobar.operators.snapshots import latest_snapshot
    from isobar.sources import tables
    from isobar.sources.snapshots import read_snapshots

    root = str(tmp_path / "root")
    tables.refined_obs(spark, sf001).write.partitionBy("as_of_date").parquet(root)
    plan = plan_text(latest_snapshot(read_snapshots(spark, root)))
    assert "PartitionFilters: [isnotnull(as_of_date" in plan and "(as_of_date#" in plan
    newest = latest_snapshot(tables.refined_obs(spark, sf001))
    assert latest_snapshot(read_snapshots(spark, root)).count() == newest.count()


def test_summary_join_gives_the_same_rows_with_and_without_broadcast(spark, sf001):
    from pyspark.sql import functions as F

    from isobar.operators.joins import join_summary
    from isobar.sources import tables
    from tests.frames import assert_same_rows

    rows = tables.refined_obs(spark, sf001).select("stationNumber", "month", "hour", "air_temperature")
    summary = rows.groupBy("stationNumber", "month").agg(F.avg("air_temperature").alias("m"))
    keys = ["stationNumber", "month"]
    broadcast = join_summary(rows, summary, keys)
    shuffled = join_summary(rows, summary, keys, max_rows=0)
    assert "BroadcastHashJoin" in plan_text(broadcast)
    assert_same_rows(shuffled.toPandas(), broadcast.toPandas())
