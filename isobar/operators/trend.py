"""Long-term temperature trend of every station, by the median slope over all pairs of years.

Months are compared with the same month of other years before years are compared, so gaps
in some seasons don't look like warming.  The trend is Sen's slope and its evidence the
Mann-Kendall test, which single odd years hardly move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.calendar import is_real_hour
from isobar.schema import TIME_COLUMNS

EQUAL = 1e-9  # smaller differences are rounding errors


def yearly_anomalies(observations: DataFrame) -> DataFrame:
    """``anomaly`` per station and year: how much warmer its months were than those months usually are."""
    monthly = (observations.where(is_real_hour(*(F.col(c) for c in TIME_COLUMNS)))
               .groupBy("stationNumber", "year", "month").agg(F.avg("air_temperature").alias("value")))
    # A station's calendar month has one value a year, so these lists stay short.
    months = monthly.groupBy("stationNumber", "month").agg(
        F.avg("value").alias("usual"), F.collect_list(F.struct("year", "value")).alias("values"))
    return (months.select("stationNumber", "usual", F.inline("values"))
            .groupBy("stationNumber", "year").agg(F.avg(F.col("value") - F.col("usual")).alias("anomaly")))


def station_trends(observations: DataFrame) -> DataFrame:
    """Trend per station with at least two years of data.

    ``n_years``; ``trend_per_decade``, ten times the median difference in anomaly per year
    over all pairs of years; ``s``, pairs whose later year is warmer minus those whose later
    year is colder; and ``z``, the same in standard deviations of what chance would give.
    """
    years = (yearly_anomalies(observations).groupBy("stationNumber")
             .agg(F.sort_array(F.collect_list(F.struct("year", "anomaly"))).alias("years")).where(F.size("years") > 1))
    pairs = F.expr("""flatten(transform(years, (a, i) -> transform(slice(years, i + 2, size(years)),
        b -> struct(b.anomaly - a.anomaly as rise, b.year - a.year as span))))""")
    slopes = years.select("stationNumber", F.size("years").cast("long").alias("n"), pairs.alias("pairs")).select(
        "stationNumber", "n", F.expr("sort_array(transform(pairs, p -> p.rise / p.span))").alias("slopes"),
        F.expr(f"""aggregate(pairs, 0L, (s, p) -> s + case when p.rise > {EQUAL} then 1L when p.rise < -{EQUAL} then -1L
                                                         else 0L end)""").alias("s"))
    trend = F.expr("5 * (slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2])")
    spread = F.sqrt(F.expr("n * (n - 1) * (2 * n + 5) / 18"))
    return slopes.select("stationNumber", F.col("n").alias("n_years"),
                         F.when(F.abs(trend) > EQUAL, trend).otherwise(0.0).alias("trend_per_decade"), "s",
                         ((F.col("s") - F.signum("s")) / spread).alias("z"))
