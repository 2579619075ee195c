"""Property checks against brute-force Python versions on random small panels."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricecast.operators.stage1 import combined_rollup, type_pivot
from pricecast.schema import MEASURES, PANEL_SCHEMA

maybe = lambda s: st.one_of(st.none(), s)
price = maybe(st.floats(min_value=0.0, max_value=5.0, allow_nan=False))
volume = maybe(st.sampled_from([0.0, 1.0, 2.5, 100.0, 1e6]))
cell = st.tuples(st.integers(0, 3), st.sampled_from(["A", "B"]), st.sampled_from(["conventional", "organic"]), price, volume)


def brute_rollup(rows):
    groups = {}
    for week, region, kind, p, v in rows:
        groups.setdefault((week, region), []).append((kind, p, v))
    out = {}
    for key, items in groups.items():
        num = sum(p * v for _, p, v in items if p is not None and v is not None)
        den = sum(v for _, _, v in items if v is not None)
        out[key] = (num / den if den != 0 else None, den)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cell, min_size=1, max_size=12, unique_by=lambda c: c[:3]))
def test_rollup_and_pivot_match_brute_force(spark, rows):
    base = dt.date(2019, 1, 6)
    data = [
        (base + dt.timedelta(days=7 * w), g, k, *[p if m == "AveragePrice" else v if m == "TotalVolume" else 1.0 for m in MEASURES], dt.datetime(2020, 1, 1))
        for w, g, k, p, v in rows
    ]
    panel = spark.createDataFrame(data, PANEL_SCHEMA)
    want = brute_rollup(rows)
    got = {((r.Date - base).days // 7, r.Region): (r.AveragePrice_combined, r.TotalVolume_combined) for r in combined_rollup(panel).collect()}
    assert set(got) == set(want)
    for key, (p, v) in want.items():
        gp, gv = got[key]
        assert gv == v
        assert (gp is None and p is None) or math.isclose(gp, p, rel_tol=1e-12)
    pivot = {((r.Date - base).days // 7, r.Region): r for r in type_pivot(panel).collect()}
    for w, g, k, p, _ in rows:
        assert pivot[(w, g)][f"AveragePrice_{k}"] == p
