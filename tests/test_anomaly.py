"""Interquartile bands and anomaly flags on small series built here, and against pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from feedlens.operators import anomaly
from feedlens.plans import queries as q


def _series(spark, values):
    t0 = dt.datetime(2026, 1, 1)
    rows = [("feed", "views", t0 + dt.timedelta(minutes=15 * i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "service string, metric string, ts timestamp_ntz, value double")


def test_spike_is_flagged_with_its_deviation(spark):
    bands = anomaly.iqr_bands(_series(spark, [10, 12, 11, 13, 12, 100]))
    last = bands.orderBy("ts").collect()[-1]
    assert (last.q25, last.q75) == (11.0, 12.0)
    flags = anomaly.detect_anomalies(bands).orderBy("ts").collect()[-1]
    # Only the last row has a raw band (8 to 15), so the smoothed band equals it.
    assert (flags.low, flags.up) == (8.0, 15.0)
    assert flags.is_anomaly is True
    assert flags.deviation == pytest.approx(100 / 12 - 1)


def test_value_on_the_band_edge_is_not_an_anomaly(spark):
    flags = anomaly.detect_anomalies(anomaly.iqr_bands(_series(spark, [10, 12, 11, 13, 12, 15])))
    assert flags.orderBy("ts").collect()[-1].is_anomaly is False


def test_null_in_the_window_gives_no_band(spark):
    rows = anomaly.iqr_bands(_series(spark, [10, None, 11, 13, 12, 14, 15, 16])).orderBy("ts").collect()
    assert rows[6].q25 is None and rows[7].q25 == 12.0


def _expected_bands(values, a=3):
    """Quartiles of the five values before each one, and the mean of the raw bands up to two places away."""
    quartiles = []
    for i in range(len(values)):
        ordered = sorted(values[i - 5:i]) if i >= 5 else None
        quartiles.append((ordered[1], ordered[3]) if ordered else None)
    bands = [q and (q[0] - a * (q[1] - q[0]), q[1] + a * (q[1] - q[0])) for q in quartiles]
    out = []
    for i, q in enumerate(quartiles):
        near = [b for b in bands[max(0, i - 2):i + 3] if b]
        low, up = (sum(b[side] for b in near) / len(near) if near else np.nan for side in (0, 1))
        out.append((*(q or (np.nan, np.nan)), up, low))
    return out


def test_bands_match_plain_loop_on_real_buckets(spark, sf001):
    got = q.iqr_bands(spark, sf001).where("service = 'feed' AND metric = 'views'").orderBy("ts").toPandas()
    want = np.array(_expected_bands(got["value"].tolist()))
    np.testing.assert_allclose(got[["q25", "q75", "up", "low"]].astype(float), want, equal_nan=True)


def test_segment_results_do_not_depend_on_other_segments(spark, sf001):
    from feedlens.sources import logs
    feed = logs.load_clean_feed(spark, sf001)
    msgs = logs.load_clean_messages(spark, sf001)

    def flags(f, m):
        s = anomaly.bucket_series(anomaly.feed_bucket_metrics(f, keys=("os",)),
                                  anomaly.message_bucket_metrics(m, keys=("os",)), ("os",))
        out = anomaly.detect_anomalies(anomaly.iqr_bands(s, ("os",)), ("os",))
        return out.where("os = 'iOS'").toPandas().sort_values(["service", "metric", "ts"]).reset_index(drop=True)

    both = flags(feed.where("os IS NOT NULL"), msgs.where("os IS NOT NULL"))
    alone = flags(feed.where("os = 'iOS'"), msgs.where("os = 'iOS'"))
    pd.testing.assert_frame_equal(both, alone)
