"""Look-backs by calendar weeks, with weeks missing from the series."""

import datetime as dt
import statistics

import pytest

from pricecast.operators.calendar_lags import build_calendar_features
from pricecast.operators.ingest import clean_panel
from pricecast.operators.stage1 import combined_rollup, type_pivot
from pricecast.sources import read_weekly_reports


def test_lags_are_exactly_four_weeks_old(spark, sf001):
    panel = clean_panel(read_weekly_reports(spark, sf001))
    weekly = {(r.Date, r.Region): r.asDict() for r in combined_rollup(panel).join(type_pivot(panel), ["Date", "Region"]).collect()}
    rows = build_calendar_features(panel).collect()
    assert len(rows) == panel.count()
    back = lambda r, weeks, region=None: weekly.get((r.Date - dt.timedelta(weeks=weeks), region or r.Region), {})
    gaps = 0
    for r in rows:
        before = back(r, 4)
        gaps += not before
        for name in ("AveragePrice_conventional", "4046_organic", "TotalVolume_combined", "AveragePrice_combined"):
            assert r[f"{name}_lag_4"] == before.get(name)
        lent = None if r.Region == "National" else back(r, 4, "National").get("AveragePrice_combined")
        assert r["National_AveragePrice_combined_lag_4"] == lent
        prices = [back(r, weeks).get("AveragePrice_combined") for weeks in range(4, 16)]
        got = (r.rolling_12_mean, r.rolling_12_std, r.rolling_12_max, r.rolling_12_min)
        if None in prices:
            assert got == (None,) * 4
        else:
            assert got == pytest.approx((statistics.fmean(prices), statistics.stdev(prices), max(prices), min(prices)))
    assert gaps > 10
