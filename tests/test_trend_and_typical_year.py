import random
from statistics import mean, median

import pytest

from isobar.operators.trend import station_trends
from isobar.operators.typical_year import typical_year
from isobar.schema import OBS_SCHEMA


def row(station, year, month, day, hour, temperature, wind=10):
    return (station, year, month, day, hour, temperature, temperature - 20, 10000, 0, wind, 0, 0, 0)


def test_trend_ignores_seasonal_gaps_and_single_odd_years(spark):
    # Made-up stations: summers are 20 degrees warmer; station 1 warms by half a degree a year but for one odd year.
    rows = [row(1, y, m, 1, 0, 200 * (m == 7) + 5 * (y - 2000) + 900 * (y == 2006)) for y in range(2000, 2011) for m in (1, 7)
            if (y, m) != (2000, 1)]
    rows += [row(2, y, 1, 1, 0, 100) for y in range(2000, 2005)] + [row(3, 2000, 1, 1, 0, 1), row(3, 2001, 2, 30, 0, 1)]
    found = {r.stationNumber: r for r in station_trends(spark.createDataFrame(rows, OBS_SCHEMA)).collect()}
    assert set(found) == {1, 2}
    assert found[1].n_years == 11 and found[1].trend_per_decade == pytest.approx(50, abs=10) and found[1].z > 2
    assert (found[2].trend_per_decade, found[2].s, found[2].z) == (0, 0, 0)


def test_trend_equals_the_plain_median_of_slopes(spark):
    rng = random.Random(5)
    rows = [row(s, y, 3, d, 0, rng.randrange(-50, 50)) for s in range(5) for y in rng.sample(range(1980, 2020), 9) for d in (1, 2)]
    found = {r.stationNumber: r.trend_per_decade for r in station_trends(spark.createDataFrame(rows, OBS_SCHEMA)).collect()}
    for s in range(5):
        by_year = {y: mean(r[5] for r in rows if r[:2] == (s, y)) for y in {r[1] for r in rows if r[0] == s}}
        slopes = [(by_year[b] - by_year[a]) / (b - a) for a in by_year for b in by_year if b > a]
        assert found[s] == pytest.approx(10 * median(slopes), abs=1e-9)


def test_typical_month_is_the_one_most_like_all(spark):
    # Made-up Januaries: 2001 is cold, 2002 usual and 2003 warm; 2004 repeats 2002, so the earlier one is taken.
    shift = {2001: -90, 2002: 0, 2003: 90, 2004: 0}
    rows = [row(1, y, 1, d, h, 10 * h + shift[y]) for y in shift for d in (1, 2) for h in range(24)]
    rows += [row(1, 2002, 1, 1, 0, 0), row(1, 2004, 2, 29, 0, 5), row(1, 2004, 2, 28, 0, 5), row(1, 2001, 13, 1, 0, 5)]
    found = typical_year(spark.createDataFrame(rows, OBS_SCHEMA)).collect()
    assert {(r.month, r.source_year) for r in found} == {(1, 2002), (2, 2004)}
    assert len(found) == 49 and len({(r.month, r.day, r.hour) for r in found}) == 49


def test_empty_table(spark):
    none = spark.createDataFrame([], OBS_SCHEMA)
    assert typical_year(none).count() == 0 == station_trends(none).count()
