"""Approximate, robust and learned statistics against brute-force computations."""

import math

import pytest

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from isobar.operators import stats as S
from isobar.operators.snapshots import latest_snapshot
from isobar.sources import tables


def latest_pdf(spark, tables_dir):
    return latest_snapshot(tables.refined_obs(spark, tables_dir)).toPandas()


def brute_sigma_clip(values):
    kept = np.array(values, dtype=float)
    passes = 0
    while True:
        passes += 1
        m, s = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= 3 * s
        if keep.all():
            return len(values), len(kept), passes, m, s
        kept = kept[keep]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sigma_clip_matches_brute_force(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    pdf = latest_pdf(spark, tables_dir)
    # Made-up outliers appended to one station-month, so clipping takes several passes.
    extra = pdf.iloc[:1].copy()
    rows = [extra.assign(air_temperature=v) for v in [3000, 2500, -2800, 900, 901, 902]]
    pdf = pd.concat([pdf, *rows], ignore_index=True)
    got = S.sigma_clip_outliers(spark.createDataFrame(pdf)).toPandas().set_index(["stationNumber", "month"])
    for (st, mo), g in pdf.groupby(["stationNumber", "month"]):
        n, k, it, m, s = brute_sigma_clip(g["air_temperature"].tolist())
        r = got.loc[(st, mo)]
        assert (r.n_rows, r.n_kept, r.iterations) == (n, k, it), (st, mo)
        assert math.isclose(r.mean_kept, m, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.std_kept, s, rel_tol=1e-9, abs_tol=1e-9)
    assert got["iterations"].max() >= 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    pdf = latest_pdf(spark, tables_dir)
    got = S.approx_temperature_quantiles(latest_snapshot(tables.refined_obs(spark, tables_dir))).toPandas()
    for r in got.itertuples():
        vals = np.sort(pdf.loc[pdf.stationNumber == r.stationNumber, "air_temperature"].to_numpy())
        n = len(vals)
        assert r.n_rows == n
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            tol = max(1, 0.01 * n)
            target = math.ceil(q * n)
            positions = np.nonzero(vals == v)[0] + 1
            assert len(positions) and np.any(np.abs(positions - target) <= tol), (r.stationNumber, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_hours_within_tolerance(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    refined = tables.refined_obs(spark, tables_dir)
    got = S.approx_distinct_station_hours(refined).toPandas().set_index(["stationNumber", "year"])
    exact = (refined.select("stationNumber", "year", "month", "day", "hour").distinct()
             .groupBy("stationNumber", "year").count().toPandas().set_index(["stationNumber", "year"]))
    assert len(got) == len(exact)
    for key, r in exact.iterrows():
        est = got.loc[key, "approx_hours"]
        if r["count"] < 100:
            assert est == r["count"]
        assert abs(est - r["count"]) <= 0.05 * r["count"]


def test_feed_delivery_lag_against_exact_lags(spark, sf001):
    from isobar.plans.feed import feed_delivery_lag
    from isobar.streaming.feed import good_records_with_event_time

    got = feed_delivery_lag(spark, sf001).toPandas()
    ev = good_records_with_event_time(tables.feed_records(spark, sf001)).select(
        "stationNumber", "kafka_ts", "event_time",
        ((F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / 3.6e9).alias("lag")).toPandas()
    ev["broker_date"] = ev.kafka_ts.dt.tz_localize(None).dt.date if ev.kafka_ts.dt.tz is None else ev.kafka_ts.dt.tz_convert("UTC").dt.date
    assert got.n_records.sum() == len(ev)
    for r in got.itertuples():
        lags = np.sort(ev[(ev.stationNumber == r.stationNumber) & (ev.broker_date == r.broker_date)].lag.to_numpy())
        assert len(lags) == r.n_records
        assert math.isclose(lags.max(), r.max_lag_hours, rel_tol=1e-9, abs_tol=1e-9)
        assert (lags > 48).sum() == r.n_past_allowance
        assert r.p50_lag_hours in lags and r.p90_lag_hours in lags
