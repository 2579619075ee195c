"""Tuning, forecast backtests, and the comparison of served with training values, on a small invented panel."""

import datetime as dt
import json
import math

import pytest

from report_rows import report, reports_frame
from pricecast.operators import requests as req
from pricecast.operators.features import feature_names
from pricecast.plans import jobs, panel
from pricecast.schema import FEATURE_CONFIGS_SCHEMA, MODEL_REGISTRY_SCHEMA, PARAM_ENTRIES_SCHEMA

START = dt.date(2019, 1, 6)
WEEKS = 70


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two regions with a yearly wave of prices, and one that is too short for any fold."""
    rows = []
    for region, weeks in (("National", WEEKS), ("Harbour", WEEKS), ("Newtown", 6)):
        for kind in ("conventional", "organic"):
            for w in range(weeks):
                day = START + dt.timedelta(weeks=WEEKS - weeks + w)
                price = 1.5 + (kind == "organic") + 0.5 * math.sin(w / 8)
                loaded = dt.datetime.combine(day, dt.time(12))
                rows.append(report(len(rows), day.isoformat(), region, kind, price=price, loaded=loaded))
    path = str(tmp_path_factory.mktemp("panel"))
    reports_frame(spark, rows).write.parquet(f"{path}/weekly_reports.parquet")
    # One shallow tree at a tiny rate can't follow the wave, so any other candidate is better.
    weak = json.dumps({"n_estimators": "1", "max_depth": "1", "learning_rate": "0.001"})
    spark.createDataFrame([(1, "Harbour", weak)], PARAM_ENTRIES_SCHEMA).write.parquet(f"{path}/param_entries.parquet")
    spark.createDataFrame([], MODEL_REGISTRY_SCHEMA).write.parquet(f"{path}/model_registry.parquet")
    configs = [(1, "type only", [], [], [], [], [], "none", False), (2, "lags", [4], [], [], [], [], "none", False)]
    spark.createDataFrame(configs, FEATURE_CONFIGS_SCHEMA).write.parquet(f"{path}/feature_configs.parquet")
    return path


def test_shift_of_served_values(spark):
    schema = "Region string, field string, value double"
    trained = spark.createDataFrame([("A", "x", 1.0), ("A", "x", 3.0), ("A", "x", None), ("A", "flat", 5.0)], schema)
    served = spark.createDataFrame([("A", "x", 3.000001), ("A", "x", 4.0), ("A", "x", 4.0), ("A", "flat", 5.0), ("A", "new", 7.0)], schema)
    got = {r.field: r for r in req.value_shift(served, trained).collect()}
    x = got["x"]
    assert (x.records, x.served_min, x.served_max, x.train_min, x.train_max, x.outside_range) == (3, 3.000001, 4.0, 1.0, 3.0, 2)
    assert x.mean_shift == pytest.approx((11.000001 / 3 - 2) / math.sqrt(2))
    assert (got["flat"].outside_range, got["flat"].mean_shift) == (0, None)
    assert tuple(got["new"])[2:] == (1, 7.0, 7.0, None, None, None, None)


def test_delivered_files_keep_every_text(spark, scratch):
    # made up for the test: names that are easily lost on the way
    names = ["NA", "null", ' "Quay", north ', "two\nlines", "Überlingen"]
    lines = [',Date,AveragePrice,Total Volume,4046,4225,4770,Total Bags,Small Bags,Large Bags,XLarge Bags,type,year,region,report_id,loaded_at']
    for i, name in enumerate([*names, ""]):
        quoted = name.replace('"', '""')
        lines.append(f'{i},2021-03-07,0.1,1,2,3,4,5,6,7,NaN, Organic ,2021,"{quoted}",{i},2021-03-08T01:02:03.000004Z')
    with open(f"{scratch}/week.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    got = {r.Region: r for r in panel.ingest_csv_delivery(spark, f"{scratch}/week.csv", f"{scratch}/out").collect()}
    assert set(got) == set(names)
    one = got["NA"]
    assert (one.Type, one.AveragePrice, one.XLargeBags, one.loaded_at.microsecond) == ("organic", 0.1, None, 4)
    assert [r.reason for r in jobs.read_quarantine(spark, f"{scratch}/out").collect()] == ["missing_region"]
