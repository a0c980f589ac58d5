"""Sky labels, file-name parsing, text export round trip and exactly-once batch commits."""

import os

import pytest
from pyspark.sql import functions as F

from isobar.functions.sky import sky_label, sky_label_spaced
from isobar.functions.parsing import station_number
from isobar.llm.archive_files import create_file, move_file
from isobar.operators import reports
from isobar.operators.ingest import parse_observations
from isobar.plans import ingest
from isobar.plans.ingest import isd_lines, write_station_files
from isobar.schema import OBS_COLUMNS
from isobar.sources import filesystem
from isobar.streaming.commit import commit_batch, read_batches

UNDERSCORE = ["None", "One_okta", "Two_okta", "three_okta", "foru_okta", "five_okta", "six_okta",
              "seven_okta", "eight_okta", "Sky_obscured", "Partial_obscuration", "Thin_scattered", "Scattered",
              "Dark_scattered", "Thin_broken", "Broken", "Dark_broken", "Thin_overcast", "Overcast", "Dark_overcast"]


def test_sky_labels(spark):
    codes = list(range(20)) + [-1, 20, -9999, None]
    df = spark.createDataFrame([(c,) for c in codes], "c int")
    got = {r["c"]: (r["u"], r["s"]) for r in df.select("c", sky_label(F.col("c")).alias("u"),
                                                           sky_label_spaced(F.col("c")).alias("s")).collect()}
    for c in range(20):
        assert got[c] == (UNDERSCORE[c], UNDERSCORE[c].replace("_", " "))
    for c in (-1, 20, -9999):
        assert got[c] == ("Not_valid", "Not_valid")
    assert got[None] == (None, None)


def test_sky_label_sql_function(spark):
    from isobar.functions.sky import register_sky_label_function
    name = register_sky_label_function(spark)
    got = spark.sql(f"SELECT {name}(4) AS a, {name}(21) AS b, {name}(CAST(NULL AS INT)) AS c").first()
    assert (got.a, got.b, got.c) == ("foru_okta", "Not_valid", None)


def test_station_from_file_names(spark):
    # Made-up station file names, including ones that are not station numbers.
    names = ["010010-99999-2016", "722950-23174-2016.gz", "A00002-99999-2016", "+12-1-2016", "2147483648-1-1"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.s for r in df.select("n", station_number(F.col("n")).alias("s")).collect()}
    assert got == {"010010-99999-2016": 10010, "722950-23174-2016.gz": 722950, "A00002-99999-2016": None,
                   "+12-1-2016": 12, "2147483648-1-1": None}


def test_export_round_trip(spark, tmp_path):
    # Made-up observations, one with an impossible date and year -9999.
    rows = [(10015, 2013, 1, 2, 3, -10, -30, 10100, 140, 50, 8, 0, 0),
            (10015, 2013, 1, 2, 1, 250, 150, 10130, 270, 40, 10, -1, 0),
            (999999, -9999, 13, 32, 24, 5, 5, 5, 5, 5, 21, 5, 5)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in OBS_COLUMNS))
    lines = isd_lines(df)
    first = lines.where("year = 2013 and hour = 3").first()
    assert first.file_name == "010015-99999-2013"
    assert first.line == "2013 01 02 03   -10   -30 10100   140    50     8     0     0"
    assert lines.where("year = -9999").first().file_name == "999999-99999--9999"
    out = str(tmp_path / "files")
    write_station_files(lines, out)
    assert [f for f in sorted(os.listdir(out)) if f[0] not in "._"] == ["010015-99999-2013", "999999-99999--9999"]
    with open(os.path.join(out, "010015-99999-2013")) as fh:
        assert [ln.split()[3] for ln in fh.read().splitlines()] == ["01", "03"]
    back = parse_observations(lines.select(F.concat(F.lit("x/"), "file_name").alias("file_path"),
                                           F.col("line").alias("value")))
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_work_on_the_driver_does_not_grow_with_the_files(spark, tmp_path, monkeypatch):
    paths, real = [], filesystem.hadoop_fs
    for module in (filesystem, ingest):
        monkeypatch.setattr(module, "hadoop_fs", lambda session, path: paths.append(path) or real(session, path))
    used = []
    for n in (2, 30):
        rows = spark.range(n).select(*[F.col("id").cast("int").alias(c) for c in OBS_COLUMNS])
        write_station_files(isd_lines(rows), str(tmp_path / str(n)))
        assert len([f for f in os.listdir(tmp_path / str(n)) if f[0] not in "._"]) == n
        used.append(len(paths))
    assert used[1] == 2 * used[0]


def test_export_never_replaces_a_file(spark, tmp_path):
    rows = spark.range(1).select(*[F.lit(1).alias(c) for c in OBS_COLUMNS])
    (tmp_path / "000001-99999-1").write_text("kept")
    with pytest.raises(Exception, match="could not move"):
        write_station_files(isd_lines(rows), str(tmp_path))
    assert (tmp_path / "000001-99999-1").read_text() == "kept"


def test_moving_a_file_again_changes_nothing(tmp_path):
    path, out = create_file(str(tmp_path), ".txt")
    with out:
        out.write(b"line\n")
    for _ in range(2):
        move_file(path, str(tmp_path / "name"))
    assert [f.read_bytes() for f in tmp_path.iterdir()] == [b"line\n"]


def test_commit_batch_is_exactly_once(spark, tmp_path):
    table = str(tmp_path / "t")
    for batch_id in (0, 1, 1, 2, 0):
        commit_batch(spark.range(3).withColumn("b", F.lit(batch_id)), table, "hourly", batch_id)
    assert read_batches(spark, table).count() == 9


def test_integer_tokens_are_whole_tokens(spark):
    from isobar.functions.parsing import parse_int32

    tokens = ["12", "+12", "-0012", "12 ", "12\u2028", "1_000", "1.5", "", "+", "\uff12\uff10\uff12\uff14",
              "2147483647", "2147483648"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r.v for r in df.select(parse_int32(F.col("t")).alias("v")).collect()]
    assert got == [12, 12, -12, None, None, None, None, None, None, 2024, 2147483647, None]


def test_station_from_filename_fails_on_a_bad_name(spark):
    import pytest
    from pyspark.errors import PySparkException

    from isobar.operators.ingest import station_from_filename

    # Made-up archive paths; the second one has no station number.
    good = [("hdfs://h:8020/raw/010010-99999-2016", "x"), ("hdfs://h:8020/raw/010010-99999-2016", "y")]
    df = spark.createDataFrame(good, "file_path string, value string")
    assert [tuple(r) for r in station_from_filename(df).collect()] == [
        ("hdfs://h:8020/raw/010010-99999-2016", "010010-99999-2016", 10010)]
    bad = spark.createDataFrame(good + [("hdfs://h:8020/raw/A00002-99999-2016", "z")], "file_path string, value string")
    with pytest.raises(PySparkException, match="A00002-99999-2016"):
        station_from_filename(bad).count()


def test_too_many_sky_codes_are_an_error(spark, monkeypatch):
    refined = spark.range(30).selectExpr("1 as stationNumber", "cast(id as int) as sky_condition", "1 as air_temperature")
    assert len(reports.temperature_by_sky_pivot(refined).columns) == 31
    monkeypatch.setattr(reports, "MAX_SKY_CODES", 29)
    with pytest.raises(ValueError, match="more than 29 distinct sky codes"):
        reports.temperature_by_sky_pivot(refined)
