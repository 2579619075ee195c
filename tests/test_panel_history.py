"""The panel's history against the panel rebuilt for single dates."""

import datetime as dt

from pyspark.sql import functions as F

from pricecast.operators import ingest
from pricecast.operators.features import build_features
from pricecast.schema import MEASURES, PANEL_KEYS
from pricecast.sources import read_weekly_reports
from report_rows import LOAD, report, reports_frame


def at(days):
    return LOAD + dt.timedelta(days=days)


def test_states_follow_each_other_without_gaps(spark):
    rows = [
        report(1, "2019-12-29", "North", "organic", price=1.0),
        report(1, "2019-12-29", "North", "organic", price=1.0),
        report(2, "2019-12-29", "North", "organic", price=float("nan"), loaded=at(3)),
        report(3, "2019-12-29", "North", "organic", price=3.0, loaded=at(3)),
        report(4, "2019-12-29", "North", "organic", price=3.0, loaded=at(9)),
        report(5, "not a date", "North", "organic", loaded=at(9)),
    ]
    got = ingest.panel_history(reports_frame(spark, rows)).orderBy("valid_from").collect()
    assert [(r.report_id, r.AveragePrice, r.valid_from, r.valid_to) for r in got] == [
        (1, 1.0, at(0), at(3)), (3, 3.0, at(3), at(9)), (4, 3.0, at(9), None)
    ]


def test_history_holds_the_panel_of_every_date(spark, sf001):
    reports = read_weekly_reports(spark, sf001)
    times = ["2018-02-01 00:00:00", "2019-07-01 12:30:00", "2020-06-30 00:00:00", "2030-01-01 00:00:00"]
    measures = [F.col(f"`{m}`") for m in MEASURES]
    panels = ingest.panels_as_of(ingest.panel_history(reports), times).persist()
    for time in times:
        of_time = panels.where(F.col("as_of") == F.lit(time).cast("timestamp")).select(*PANEL_KEYS, *measures)
        assert sorted(of_time.collect(), key=str) == sorted(ingest.panel_as_of(reports, time).select(*PANEL_KEYS, *measures).collect(), key=str)


def test_features_of_several_panels_in_one_frame(spark, sf001):
    reports = read_weekly_reports(spark, sf001).where("region in ('National', 'Barbarbar', 'Barbarbel')")
    times = ["2019-07-01 00:00:00", "2020-06-30 00:00:00"]
    panels = ingest.panels_as_of(ingest.panel_history(reports), times)
    together = build_features(panels, carry=("as_of",), scope=("as_of",)).persist()
    for time in times:
        alone = build_features(ingest.panel_as_of(reports, time))
        one = together.where(F.col("as_of") == F.lit(time).cast("timestamp")).drop("as_of")
        assert sorted(one.collect(), key=str) == sorted(alone.collect(), key=str)
