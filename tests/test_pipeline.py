"""Raw station files through ingest, snapshots and the five reports, on hand-made files."""

import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isobar.operators import reports as R
from isobar.operators.ingest import clean_observations, parse_observations
from isobar.plans.ingest import ingest_raw_snapshot
from isobar.sources.catalog import register_weather_table
from isobar.sources.raw_files import scan_station_files
from isobar.sources.snapshots import read_snapshots, write_snapshot
from tests.frames import assert_same_rows

# Made-up station files for the tests: three stations, one gzip file, one line per hour.
GOLDEN = {
    "010010-99999-2016": [
        "2016 01 01 00   -10   -30 10100   140    50     8     0     0",
        "2016 01 02 00    21   -20 10201   150    61     8    -1     5",
        "2016 02 01 12    40    10 10000     0     0     0     0     0",
        "2016 02 02 12    99    10 10000   200    30     4     0 -9999",
    ],
    "010010-99999-2017": ["2017 01 01 00    10     0  9900   360    30     4     3    12"],
    "722950-23174-2016.gz": [
        "2016 07 04 12   250   150 10130   270    40    10     0     0",
        "2016 07 05 12   261   160 10140   280    45    25     0     0",
    ],
    "999999-00102-2016": ["2016 03 01 06    55 -9999 -9999 -9999    20 -9999     0 -9999"],
}


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        data = ("\n".join(lines) + "\n").encode()
        path = os.path.join(folder, name)
        if name.endswith(".gz"):
            with gzip.open(path, "wb") as f:
                f.write(data)
        else:
            with open(path, "wb") as f:
                f.write(data)
    return folder


@pytest.fixture()
def golden_raw(tmp_path):
    return write_files(str(tmp_path / "raw"), GOLDEN)


def rows(df):
    return df.toPandas()


def test_golden_pipeline_reports(spark, golden_raw, tmp_path):
    root = str(tmp_path / "root")
    written = ingest_raw_snapshot(spark, golden_raw, root, "31-12-2017")
    assert written.count() == 6
    refined = read_snapshots(spark, root)
    pd_ = __import__("pandas")
    a1 = pd_.DataFrame({"stationNumber": [10010, 10010, 722950], "hour": [0, 12, 12],
                        "avg_temperature": [7.0, 40.0, 255.5]})
    assert_same_rows(rows(R.avg_temperature_by_hour(refined)), a1)
    a2 = pd_.DataFrame({"stationNumber": [10010, 722950], "Total_Records": [4, 2]})
    assert_same_rows(rows(R.record_count_by_station(refined)), a2)
    a3 = rows(R.temperature_by_sky_pivot(refined))
    assert sorted(a3.columns) == sorted(["stationNumber", "0", "4", "8", "10", "25"])
    exp3 = pd_.DataFrame({"stationNumber": [10010, 722950], "0": [40, None], "4": [10, None],
                          "8": [11, None], "10": [None, 250], "25": [None, 261]})
    assert_same_rows(a3, exp3)
    a4 = pd_.DataFrame({"stationNumber": [10010, 10010, 722950], "month": [1, 2, 7],
                        "sum_wid_spd": [47.0, 0.0, 42.5]})
    assert_same_rows(rows(R.avg_wind_by_month(refined)), a4)
    a5 = rows(R.pressure_by_sky_pivot(R.labelled_view(spark, refined)))
    exp5 = pd_.DataFrame({
        "stationNumber": [10010, 10010, 722950], "year": [2016, 2017, 2016],
        "None": [10000.0, None, None], "Not_valid": [None, None, 10140.0],
        "Partial_obscuration": [None, None, 10130.0], "eight_okta": [10150.5, None, None],
        "foru_okta": [None, 9900.0, None],
    })
    assert_same_rows(a5, exp5)


def test_snapshot_has_ten_files_and_run_date(spark, tmp_path):
    # Made-up hourly lines for one station.
    lines = [f"2016 01 {1 + h // 24:02d} {h % 24:02d} {h:5d} 0 10000 90 20 4 0 0" for h in range(200)]
    raw = write_files(str(tmp_path / "raw"), {"010010-99999-2016": lines})
    root = str(tmp_path / "root")
    ingest_raw_snapshot(spark, raw, root, "31-12-2017")
    part = os.path.join(root, "as_of_date=31-12-2017")
    assert len([f for f in os.listdir(part) if f.startswith("part-")]) == 10
    assert {r[0] for r in read_snapshots(spark, root).select("as_of_date").distinct().collect()} == {"31-12-2017"}
    assert read_snapshots(spark, root).count() == 200


VALID = "2016 01 01 00 10 0 9900 360 30 4 3 12"


def parse_one(spark, tmp_path, line, name="010010-99999-2016"):
    folder = write_files(str(tmp_path / f"raw{abs(hash(line))}"), {name: [line]})
    return parse_observations(scan_station_files(spark, folder))


@pytest.mark.parametrize("line", [
    VALID.replace(" ", "\t"),
    VALID + "   ",
    VALID + " junk",
    VALID.replace(" 10 ", " +10 "),
])
def test_accepted_variants_give_the_same_row(spark, tmp_path, line):
    got = parse_one(spark, tmp_path, line).collect()
    want = parse_one(spark, tmp_path, VALID).collect()
    assert got == want


# Deliberately malformed lines, made up for the tests.
@pytest.mark.parametrize("line", [
    " " + VALID,
    "",
    "2016 01 01 00 10 0 9900 360 30 4 3",
    VALID.replace(" 10 ", " 1.5 "),
    VALID.replace(" 10 ", " 2147483648 "),
    VALID.replace("2016", "x2016"),
    "2016 01 01 00 -9999 0 9900 360 30 x 3 12",
])
def test_malformed_lines_fail_under_count_and_collect(spark, tmp_path, line):
    df = parse_one(spark, tmp_path, line)
    with pytest.raises(PySparkException, match="010010-99999-2016"):
        df.count()
    with pytest.raises(PySparkException):
        df.collect()
    with pytest.raises(PySparkException):
        clean_observations(scan_station_files(spark, str(tmp_path / f"raw{abs(hash(line))}"))).count()


def test_unicode_digits_parse(spark, tmp_path):
    full_width = VALID.replace("2016", "２０１６")
    assert parse_one(spark, tmp_path, full_width).collect() == parse_one(spark, tmp_path, VALID).collect()


def test_missing_in_each_measurement_drops_row_but_year_does_not(spark, tmp_path):
    tokens = VALID.split()
    lines = []
    for i in range(4, 12):
        t = list(tokens)
        t[i] = "-9999"
        lines.append(" ".join(t))
    t = list(tokens)
    t[0] = "-9999"
    lines.append(" ".join(t))
    folder = write_files(str(tmp_path / "raw"), {"010010-99999-2016": lines})
    kept = clean_observations(scan_station_files(spark, folder)).collect()
    assert len(kept) == 1 and kept[0]["year"] == -9999


def test_bad_station_name_fails(spark, tmp_path):
    with pytest.raises(PySparkException, match="A00002"):
        parse_one(spark, tmp_path, VALID, name="A00002-99999-2016").count()


def test_failed_run_leaves_root_untouched(spark, golden_raw, tmp_path):
    root = str(tmp_path / "root")
    ingest_raw_snapshot(spark, golden_raw, root, "31-12-2017")
    bad = write_files(str(tmp_path / "bad"), {"010010-99999-2016": [VALID, " " + VALID]})
    with pytest.raises(PySparkException):
        ingest_raw_snapshot(spark, bad, root, "31-12-2017")
    assert read_snapshots(spark, root).count() == 6


def test_storage_scenarios(spark, golden_raw, tmp_path):
    root = str(tmp_path / "root")
    clean = clean_observations(scan_station_files(spark, golden_raw))
    empty = clean.where(F.lit(False))
    cached = None
    steps = [(clean, "31-12-2017", 6, 4), (clean, "31-12-2017", 6, 4), (clean, "01-01-2018", 12, 8),
             (empty, "01-01-2018", 6, 4)]
    for i, (rows_df, date, n_rows, a2) in enumerate(steps):
        write_snapshot(rows_df, root, date)
        if cached is None:
            cached = read_snapshots(spark, root).cache()
            cached.count()
        for df in (read_snapshots(spark, root), cached, register_weather_table(spark, root, table=f"w{abs(hash(root))}")):
            assert df.count() == n_rows, (i, date)
        got = R.record_count_by_station(read_snapshots(spark, root)).where("stationNumber = 10010").first()
        assert got["Total_Records"] == a2
    assert read_snapshots(spark, root, "01-01-2018").count() == 0
    assert read_snapshots(spark, root, "02-02-2020").count() == 0
    cached.unpersist()


def test_incremental_ingest_takes_each_file_once_and_fails_bad_batches(spark, tmp_path):
    from isobar.plans.ingest import ingested_files, start_incremental_file_ingest

    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "root"), str(tmp_path / "ckpt")
    first = {k: v for k, v in GOLDEN.items() if k.startswith("010010")}
    second = {k: v for k, v in GOLDEN.items() if not k.startswith("010010")}
    for files in (first, second, {}):
        write_files(landing, files)
        start_incremental_file_ingest(spark, landing, root, ckpt, "31-12-2017").awaitTermination()
    got = read_snapshots(spark, root)
    assert got.count() == 6
    assert ingested_files(spark, ckpt).count() == 4
    # A made-up file with a malformed line: its batch fails and commits nothing.
    write_files(landing, {"010020-99999-2016": [VALID, "2016 01 01"]})
    with pytest.raises(Exception, match="010020-99999-2016"):
        start_incremental_file_ingest(spark, landing, root, ckpt, "31-12-2017").awaitTermination()
    assert read_snapshots(spark, root).count() == 6


def test_snapshot_station_churn_on_made_up_runs(spark):
    from isobar.operators.snapshots import snapshot_station_churn
    from isobar.schema import REFINED_SCHEMA

    # Made-up snapshots: station 1 everywhere, 2 only in the first run, 3 from the second; one bad date.
    def obs(station, date):
        return (station, 2016, 1, 1, 0, 10, 0, 10000, 90, 20, 4, 0, 0, date)

    rows = [obs(1, "31-12-2024"), obs(2, "31-12-2024"), obs(2, "31-12-2024"),
            obs(1, "01-01-2025"), obs(3, "01-01-2025"),
            obs(1, "02-01-2025"), obs(3, "02-01-2025"), obs(3, "02-01-2025"), obs(4, "99-99-2025")]
    got = sorted(tuple(r) for r in snapshot_station_churn(spark.createDataFrame(rows, REFINED_SCHEMA)).collect())
    assert got == [("01-01-2025", "31-12-2024", 2, "disappeared", 2), ("01-01-2025", "31-12-2024", 3, "appeared", 1)]


def test_run_reports_writes_the_five_reports(spark, sf001, tmp_path):
    from isobar.operators import reports as ops
    from isobar.plans.reports import run_reports
    from isobar.sources import tables

    out = str(tmp_path / "reports")
    summary = {r.report: r.n_rows for r in run_reports(spark, sf001, out).collect()}
    assert set(summary) == set(ops.REPORT_DIRS)
    hourly = os.path.join(out, ops.REPORT_DIRS["avg_temperature_by_hour"])
    assert len([f for f in os.listdir(hourly) if f.startswith("part-")]) == 10
    refined = tables.refined_obs(spark, sf001)
    expected = {
        "avg_temperature_by_hour": ops.avg_temperature_by_hour(refined),
        "record_count_by_station": ops.record_count_by_station(refined),
        "temperature_by_sky_pivot": ops.temperature_by_sky_pivot(refined),
        "avg_wind_by_month": ops.avg_wind_by_month(refined),
        "pressure_by_sky_pivot": ops.pressure_by_sky_pivot(ops.labelled_view(spark, refined)),
    }
    for name, df in expected.items():
        written = spark.read.parquet(os.path.join(out, ops.REPORT_DIRS[name]))
        assert_same_rows(written.toPandas(), df.toPandas())
        assert summary[name] == df.count()
