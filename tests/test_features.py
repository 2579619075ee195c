import datetime as dt
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pricecast.config import DEFAULT_CONFIG, FeatureConfig
from pricecast.operators import features as feat
from pricecast.operators.stage1 import combined_rollup, stage1, type_pivot
from pricecast.schema import MEASURES, PANEL_SCHEMA


def panel_rows(spark, rows):
    """rows: (date, region, type, {measure: value}) with other measures 1.0."""
    out = []
    for d, region, kind, vals in rows:
        out.append((d, region, kind, *[vals.get(m, 1.0) for m in MEASURES], dt.datetime(2020, 1, 1)))
    return spark.createDataFrame(out, PANEL_SCHEMA)


def week(n, start=dt.date(2015, 1, 4)):
    return start + dt.timedelta(days=7 * (n - 1))


def test_rollup_and_pivot_hand_case(spark):
    d = [dt.date(2015, 1, 4) + dt.timedelta(days=7 * i) for i in range(5)]
    rows = [
        (d[0], "R", "conventional", {"AveragePrice": 1.0, "TotalVolume": 300.0}),
        (d[0], "R", "organic", {"AveragePrice": 2.0, "TotalVolume": 100.0}),
        (d[1], "R", "conventional", {"AveragePrice": 1.2, "TotalVolume": 200.0}),
        (d[2], "R", "conventional", {"AveragePrice": 1.1, "TotalVolume": 0.0}),
        (d[2], "R", "organic", {"AveragePrice": 1.9, "TotalVolume": 0.0}),
        (d[3], "R", "conventional", {"AveragePrice": None, "TotalVolume": 300.0}),
        (d[3], "R", "organic", {"AveragePrice": 2.0, "TotalVolume": 100.0}),
        (d[4], "R", "conventional", {"AveragePrice": 1.0, "TotalVolume": None}),
        (d[4], "R", "organic", {"AveragePrice": 2.0, "TotalVolume": None}),
    ]
    panel = panel_rows(spark, rows)
    got = {r.Date: (r.AveragePrice_combined, r.TotalVolume_combined) for r in combined_rollup(panel).collect()}
    assert got == {d[0]: (1.25, 400.0), d[1]: (1.2, 200.0), d[2]: (None, 0.0), d[3]: (0.5, 400.0), d[4]: (None, 0.0)}
    piv = {r.Date: r for r in type_pivot(panel).collect()}
    assert piv[d[1]].AveragePrice_organic is None and piv[d[1]].AveragePrice_conventional == 1.2
    s1 = stage1(panel)
    assert s1.count() == 9 and len(s1.columns) == 31
    # swapping the types changes nothing in the combined measures
    swapped = panel.withColumn("Type", F.when(F.col("Type") == "organic", "conventional").otherwise("organic"))
    assert sorted(combined_rollup(swapped).collect()) == sorted(combined_rollup(panel).collect())


def test_repeated_key_raises(spark):
    rows = [(week(1), "R", "organic", {}), (week(1), "R", "organic", {"AveragePrice": 3.0})]
    with pytest.raises(Exception, match="repeated"):
        stage1(panel_rows(spark, rows)).collect()
    with pytest.raises(Exception, match="repeated"):
        type_pivot(panel_rows(spark, rows)).collect()


def test_lag_then_rolling_hand_case(spark):
    # Combined price of a single-type series equals its own price: values 1..20.
    rows = [(week(i), "R", "organic", {"AveragePrice": float(i), "TotalVolume": 1.0}) for i in range(1, 21)]
    cfg = replace(DEFAULT_CONFIG, aux_regions=())
    out = feat.build_features(panel_rows(spark, rows), cfg).orderBy("Date").collect()
    assert all(r.rolling_12_mean is None for r in out[:15])
    r16, r20 = out[15], out[19]
    assert (r16.rolling_12_mean, r16.rolling_12_max, r16.rolling_12_min) == (6.5, 12.0, 1.0)
    assert math.isclose(r16.rolling_12_std, 3.605551, abs_tol=1e-6)
    assert (r20.rolling_12_mean, r20.rolling_12_max, r20.rolling_12_min) == (10.5, 16.0, 5.0)
    legacy = feat.build_features(panel_rows(spark, rows), replace(cfg, legacy_rolling=True)).orderBy("Date").collect()
    assert [r.rolling_12_mean for r in legacy][14:] == [None, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_gaps_and_aux_alignment(spark):
    target = [(week(w), "T", "organic", {"AveragePrice": float(w)}) for w in (1, 2, 3, 5, 6, 7)]
    lender = [(week(w), "National", "organic", {"AveragePrice": 100.0 + w}) for w in range(1, 8)]
    out = feat.build_features(panel_rows(spark, target + lender)).collect()
    got = {(r.Region, r.Date): (r.AveragePrice_organic_lag_4, r.National_AveragePrice_combined_lag_4) for r in out}
    assert got[("T", week(5))] == (None, 101.0)
    assert got[("T", week(6))] == (1.0, 102.0)
    assert got[("T", week(7))] == (2.0, 103.0)
    assert all(v[1] is None for k, v in got.items() if k[0] == "National")


def test_calendar_terms(spark):
    rows = [(d, "R", "organic", {}) for d in (dt.date(2015, 1, 4), dt.date(2016, 1, 3), dt.date(2017, 1, 1))]
    out = {r.Date: r for r in feat.build_features(panel_rows(spark, rows)).collect()}
    for d in out:
        r = out[d]
        assert math.isclose(r.MonthSin, 0.5, abs_tol=1e-6) and math.isclose(r.MonthCos, 0.866025, abs_tol=1e-6)
        assert math.isclose(r.DayofWeekSin, -0.781831, abs_tol=1e-6) and math.isclose(r.DayofWeekCos, 0.623490, abs_tol=1e-6)
        assert math.isclose(r.QuarterSin, 1.0, abs_tol=1e-9) and math.isclose(r.QuarterCos, 0.0, abs_tol=1e-9)
    assert math.isclose(out[dt.date(2016, 1, 3)].WeekofYearSin, 0.120537, abs_tol=1e-6)
    assert math.isclose(out[dt.date(2015, 1, 4)].WeekofYearCos, 0.992709, abs_tol=1e-6)
    assert math.isclose(out[dt.date(2017, 1, 1)].WeekofYearSin, 0.0, abs_tol=1e-9)
    assert [out[d].TimeIndex for d in sorted(out)] == [0, 52, 104]
    assert [out[d].Year for d in sorted(out)] == [2015, 2016, 2017]


def test_trend_origin_is_region_wide(spark):
    rows = [(week(1), "R", "organic", {}), (week(3), "R", "conventional", {}), (week(4), "R", "conventional", {})]
    out = {(r.Type, r.Date): r.TimeIndex for r in feat.trend_index(panel_rows(spark, rows)).collect()}
    assert out[("conventional", week(3))] == 2


def test_single_level_region_keeps_both_indicators(spark):
    rows = [(week(1), "R", "organic", {})]
    r = feat.build_features(panel_rows(spark, rows)).collect()[0]
    assert r.Type_conventional is False and r.Type_organic is True


def test_feature_columns_lender_has_one_fewer(spark):
    rows = [(week(1), "R", "organic", {}), (week(1), "National", "organic", {})]
    cols = feat.feature_columns_by_region(panel_rows(spark, rows)).collect()
    by_region = {}
    for r in cols:
        by_region.setdefault(r.Region, []).append((r.position, r.name, r.type))
    assert len(by_region["R"]) == 45 and len(by_region["National"]) == 44
    names = [n for _, n, _ in sorted(by_region["R"])]
    assert names == sorted(names) and names[0].startswith("4046")
    types = {n: t for _, n, t in by_region["R"]}
    assert types["Year"] == "integer" and types["TimeIndex"] == "long" and types["Type_organic"] == "boolean"


def test_change_reaches_features_only_four_rows_later(spark):
    rows = [(week(i), "R", "organic", {"AveragePrice": float(i)}) for i in range(1, 30)]
    base = {r.Date: r for r in feat.build_features(panel_rows(spark, rows)).collect()}
    changed = [(d, g, t, dict(v, AveragePrice=99.0) if d == week(10) else v) for d, g, t, v in rows]
    moved = {r.Date: r for r in feat.build_features(panel_rows(spark, changed)).collect()}
    names = feat.feature_names()
    for d in base:
        if d < week(14):
            assert all(base[d][n] == moved[d][n] for n in names)
    assert base[week(14)].AveragePrice_organic_lag_4 != moved[week(14)].AveragePrice_organic_lag_4


def test_features_do_not_depend_on_partitioning(spark):
    rows = [(week(i), g, t, {"AveragePrice": float(i) + len(g)}) for i in range(1, 25) for g in ("A", "B", "National") for t in ("organic", "conventional")]
    panel = panel_rows(spark, rows)
    a = sorted(feat.build_features(panel).collect())
    b = sorted(feat.build_features(panel.repartition(7).sortWithinPartitions(F.rand(3))).collect())
    assert a == b


def test_future_rows_reach_back_into_observed_rows(spark):
    rows = [(week(i), "R", "organic", {"AveragePrice": float(i)}) for i in range(1, 11)]
    rows += [(week(i), "National", "organic", {"AveragePrice": 100.0 + i}) for i in range(1, 13)]
    fut = {(r.Region, r.step): r for r in feat.future_feature_rows(panel_rows(spark, rows)).collect()}
    assert len(fut) == 8
    r1 = fut[("R", 1)]
    assert r1.Date == week(11) and r1.AveragePrice is None and r1.AveragePrice_organic_lag_4 == 7.0
    assert r1.National_AveragePrice_combined_lag_4 == 107.0
    assert fut[("R", 4)].AveragePrice_organic_lag_4 == 10.0


def test_input_example_is_first_row(spark):
    rows = [(week(2), "R", "organic", {}), (week(2), "R", "conventional", {}), (week(3), "R", "organic", {})]
    feats = feat.build_features(panel_rows(spark, rows))
    ex = feat.region_input_example(feats).collect()[0]
    assert (ex.Date, ex.Type) == (week(2), "conventional")


def test_config_refuses_lags_inside_horizon():
    with pytest.raises(ValueError):
        FeatureConfig(lags=(2,))
