import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from report_rows import LOAD, report, reports_frame
from pricecast.operators import ingest


def test_bad_rows_get_their_first_reason(spark):
    rows = [
        report(1, "2019-02-30", "A", "organic"),  # impossible day
        report(2, "2019-01-40", "A", "organic"),
        report(3, "n/a", "A", "organic"),
        report(4, "", "A", "organic"),
        report(5, None, None, "bogus"),  # bad date wins over the other failures
        report(6, "2019-1-6", "A", "organic"),  # not zero-padded
        report(7, "2019-01-06", None, "organic"),
        report(8, "2019-01-06", "", "organic"),
        report(9, "2019-01-06", "A", "fruit"),
        report(10, "2019-01-06", "A", None),
        report(11, "2019-01-06", "A", "  Organic "),  # good after trim and lower-case
        report(11, "2019-01-06", "A", "  Organic "),
    ]
    got = {r.report_id: r.reason for r in ingest.quarantine(reports_frame(spark, rows)).collect()}
    assert got == {
        1: "bad_date", 2: "bad_date", 3: "bad_date", 4: "bad_date", 5: "bad_date", 6: "bad_date",
        7: "missing_region", 8: "missing_region", 9: "bad_type", 10: "bad_type",
    }


def test_latest_load_wins_ties_to_larger_report(spark):
    later = LOAD + dt.timedelta(days=3)
    rows = [
        report(1, "2019-01-06", "A", "organic", price=1.0),
        report(2, "2019-01-06", "A", "organic", price=2.0, loaded=later),
        report(3, "2019-01-06", "A", "ORGANIC", price=3.0, loaded=later),  # same time, larger id
        report(3, "2019-01-06", "A", "ORGANIC", price=3.0, loaded=later),  # exact copy
        report(4, "2019-01-06", "A ", "organic", price=9.0),  # trailing space: another region
    ]
    panel = ingest.clean_panel(reports_frame(spark, rows))
    got = {(r.Region, r.Type): (r.AveragePrice, r.loaded_at) for r in panel.collect()}
    assert got == {("A", "organic"): (3.0, later), ("A ", "organic"): (9.0, LOAD)}


def test_nan_measures_become_null_and_order_does_not_matter(spark):
    rows = [report(i, f"2019-01-{6 + 7 * (i % 3):02d}", "A", "conventional", price=float("nan") if i == 1 else 1.5) for i in range(3)]
    a = ingest.clean_panel(reports_frame(spark, rows)).orderBy("Date").collect()
    b = ingest.clean_panel(reports_frame(spark, list(reversed(rows * 3)))).orderBy("Date").collect()
    assert a == b
    prices = [r.AveragePrice for r in a]
    assert prices.count(None) == 1 and not any(isinstance(p, float) and math.isnan(p) for p in prices)


def test_revisions_and_duplicates(spark):
    later = LOAD + dt.timedelta(days=40)
    rows = [
        report(1, "2019-01-06", "A", "organic", price=float("nan")),
        report(1, "2019-01-06", "A", "organic", price=float("nan")),
        report(2, "2019-01-06", "A", "organic", price=float("nan"), loaded=later),
        report(3, "2019-01-13", "A", "organic", price=None),
        report(4, "2019-01-13", "A", "organic", price=1.2, loaded=later),
    ]
    df = reports_frame(spark, rows)
    rev = {r.Date.isoformat(): r for r in ingest.revisions(df).collect()}
    assert rev["2019-01-06"].versions == 2 and rev["2019-01-06"].kept_report_id == 2
    assert rev["2019-01-06"].price_changed is False  # NaN equals NaN
    assert rev["2019-01-13"].price_changed is True
    assert rev["2019-01-13"].first_loaded_at == LOAD and rev["2019-01-13"].last_loaded_at == later
    assert {r.report_id: r.copies for r in ingest.duplicate_rows(df).collect()} == {1: 2}


def test_as_of_before_and_after_every_load(spark):
    rows = [report(1, "2019-01-06", "A", "organic"), report(2, "2019-01-06", "A", "organic", price=5.0, loaded=LOAD + dt.timedelta(days=1))]
    df = reports_frame(spark, rows)
    assert ingest.panel_as_of(df, "2019-12-31 00:00:00").count() == 0
    assert ingest.panel_as_of(df, "2020-01-01 12:00:00").collect()[0].AveragePrice == 1.0
    assert sorted(ingest.panel_as_of(df, "2030-01-01 00:00:00").collect()) == sorted(ingest.clean_panel(df).collect())


def test_gaps_count_missing_grid_weeks(spark):
    weeks = ["2019-01-06", "2019-01-13", "2019-01-27", "2019-02-10", "2019-02-12"]  # last is off the grid
    rows = [report(i, w, "A", "organic") for i, w in enumerate(weeks)]
    g = ingest.panel_gaps(ingest.clean_panel(reports_frame(spark, rows))).collect()[0]
    assert (g.weeks_present, g.weeks_missing) == (5, 2)
    assert g.first_date == dt.date(2019, 1, 6) and g.last_date == dt.date(2019, 2, 12)


def test_column_names_and_collisions(spark):
    df = reports_frame(spark, [report(1, "2019-01-06", "A", "organic")])
    got = {r.raw_name: r.clean_name for r in ingest.report_column_names(df).collect()}
    assert got["plu_4046"] == "4046" and got["year"] is None and got["report_id"] is None
    assert got["loaded_at"] == "loaded_at" and got["region"] == "Region"
    clash = df.withColumn("Date_", F.lit(1)).withColumnRenamed("Date_", "Date")
    with pytest.raises(ValueError):
        ingest.report_column_names(clash)


def test_strict_dates(spark):
    rows = [report(i, t, "A", "organic") for i, t in enumerate(["2019-02-28", "2020-02-29", "2019-02-29", " 2019-02-28", None])]
    got = {r.date_text: r.report_date for r in ingest.parse_dates(reports_frame(spark, rows)).collect()}
    assert got == {"2019-02-28": dt.date(2019, 2, 28), "2020-02-29": dt.date(2020, 2, 29), "2019-02-29": None, " 2019-02-28": None, None: None}
