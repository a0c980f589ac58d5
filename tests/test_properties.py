"""Properties over generated observation rows (made up by hypothesis for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isobar.operators import reports as R
from isobar.operators.ingest import drop_missing, parse_observations
from isobar.plans.ingest import isd_lines
from isobar.schema import OBS_COLUMNS

small_int = st.integers(min_value=-9999, max_value=99999)
# Years of four characters: the line format pads shorter years with leading spaces,
# and a line that starts with whitespace is rejected by the parser.
year = st.one_of(st.integers(min_value=1000, max_value=9999), st.integers(min_value=-999, max_value=-100),
                 st.just(-9999))
row = st.tuples(
    st.integers(min_value=0, max_value=999999),
    year,
    *[st.integers(min_value=-99, max_value=99) for _ in range(3)],
    *[st.one_of(st.just(-9999), small_int) for _ in range(8)],
)
rows = st.lists(row, min_size=1, max_size=40)
SCHEMA = ", ".join(f"{c} int" for c in OBS_COLUMNS)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_render_then_parse_is_identity(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    lines = isd_lines(df).select(F.concat(F.lit("raw/"), "file_name").alias("file_path"), F.col("line").alias("value"))
    assert sorted(parse_observations(lines).collect()) == sorted(df.collect())


@SETTINGS
@given(rows)
def test_drop_missing_is_idempotent_and_reports_add_up(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = drop_missing(df)
    assert sorted(drop_missing(once).collect()) == sorted(once.collect())
    n = once.count()
    counts = R.record_count_by_station(once).agg(F.sum("Total_Records")).first()[0]
    assert (counts or 0) == n
    pivot = R.temperature_by_sky_pivot(once)
    codes = [c for c in pivot.columns if c != "stationNumber"]
    totals = {r.stationNumber: r.t for r in once.groupBy("stationNumber").agg(F.sum("air_temperature").alias("t")).collect()}
    for r in pivot.collect():
        assert sum(r[c] for c in codes if r[c] is not None) == totals[r.stationNumber]
