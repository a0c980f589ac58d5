import datetime as dt

import pytest
from pyspark.sql import functions as F

from isobar.operators.history import snapshot_at, snapshot_dates
from isobar.plans.history import SNAPSHOT_HISTORY_SQL, snapshot_history
from isobar.schema import OBS_COLUMNS, REFINED_SCHEMA
from isobar.sources import history_table, tables
from isobar.sources.history_table import add_snapshot, build_history, history_dates, read_history
from tests.frames import assert_same_rows, duckdb_tables


def rows_of(date, *temperatures):
    return [(10010, 2016, 1, 1, 1, t, None if t == 7 else 0, 10000, 0, 0, 8, 0, 0, date) for t in temperatures]


# Made-up runs: values vanish, return and change their number of copies, and one run is no date.
RUNS = (rows_of("31-12-2019", 1, 1, 2, 7) + rows_of("01-01-2020", 1, 1, 2, 2, 7) + rows_of("01-02-2020", 1, 2, 2)
        + rows_of("01-03-2020", 1, 1, 7, 7) + rows_of("2020-04-01", 9))


def history(df):
    return sorted(((r.air_temperature, r.n_copies, str(r.valid_from), str(r.valid_to)) for r in df.collect()))


@pytest.fixture
def refined(spark):
    return spark.createDataFrame(RUNS, REFINED_SCHEMA)


def snapshot(refined, date):
    return refined.where(F.col("as_of_date") == date.strftime("%d-%m-%Y"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = snapshot_history(spark, tables_dir)
    assert_same_rows(found.toPandas(), duckdb_tables(tables_dir).execute(SNAPSHOT_HISTORY_SQL).df())
    refined = tables.refined_obs(spark, tables_dir)
    for date in snapshot_dates(refined)[::2]:
        want = snapshot(refined, date)
        assert snapshot_at(found, date).exceptAll(want).count() == 0 == want.exceptAll(snapshot_at(found, date)).count()


def test_runs_of_equal_copies(spark, refined, tmp_path):
    build_history(refined, str(tmp_path / "h"))
    assert history(read_history(spark, str(tmp_path / "h"))) == [
        (1, 1, "2020-02-01", "2020-03-01"), (1, 2, "2019-12-31", "2020-02-01"), (1, 2, "2020-03-01", "None"),
        (2, 1, "2019-12-31", "2020-01-01"), (2, 2, "2020-01-01", "2020-03-01"),
        (7, 1, "2019-12-31", "2020-02-01"), (7, 2, "2020-03-01", "None")]


@pytest.mark.parametrize("built", [0, 1, 3])
def test_added_snapshots_give_the_same_table(spark, refined, tmp_path, built):
    whole, path, dates = str(tmp_path / "whole"), str(tmp_path / "steps"), snapshot_dates(refined)
    build_history(refined, whole)
    if built:
        build_history(refined.where(F.col("as_of_date").isin([d.strftime("%d-%m-%Y") for d in dates[:built]])), path)
    for date in dates[built:]:
        add_snapshot(snapshot(refined, date), path, date)
    assert history_dates(spark, path) == dates
    assert history(read_history(spark, path)) == history(read_history(spark, whole))
    add_snapshot(refined.limit(0), path, dt.date(2020, 5, 1))
    assert snapshot_at(read_history(spark, path), dt.date(2020, 5, 1)).count() == 0
    assert sorted(r.air_temperature for r in snapshot_at(read_history(spark, path), dates[-1]).collect()) == [1, 1, 7, 7]


def test_a_failed_or_repeated_run_is_made_good(spark, refined, tmp_path, monkeypatch):
    path, dates = str(tmp_path / "h"), snapshot_dates(refined)
    build_history(refined.where("as_of_date in ('31-12-2019', '01-01-2020')"), path)
    before = history(read_history(spark, path))
    with monkeypatch.context() as patched:
        patched.setattr(history_table, "_add_run", lambda *_: 1 / 0)  # the run ends before its last step
        with pytest.raises(ZeroDivisionError):
            add_snapshot(snapshot(refined, dates[3]), path, dates[2])
    assert history(read_history(spark, path)) == before
    for wrong_first in (dates[3], dates[2]):
        add_snapshot(snapshot(refined, wrong_first), path, dates[2])
    add_snapshot(snapshot(refined, dates[3]), path, dates[3])
    build_history(refined, str(tmp_path / "whole"))
    assert history(read_history(spark, path)) == history(read_history(spark, str(tmp_path / "whole")))
    with pytest.raises(ValueError, match="must be added before"):
        add_snapshot(snapshot(refined, dates[0]), path, dates[0])


def test_later_runs_of_the_job_add_new_snapshots(spark, refined, tmp_path):
    for name, part in (("first", refined.where("as_of_date != '01-03-2020'")), ("all", refined)):
        part.write.parquet(str(tmp_path / name / "refined_obs.parquet"))
        found = snapshot_history(spark, str(tmp_path / name), str(tmp_path / "h"))
    assert history(found) == history(snapshot_history(spark, str(tmp_path / "all")))


def test_no_snapshots(spark, refined, tmp_path):
    build_history(refined.limit(0), str(tmp_path / "h"))
    assert read_history(spark, str(tmp_path / "h")).count() == 0
