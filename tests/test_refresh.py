"""Refreshing the feature table where late reports reach it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricecast.operators.features import build_features
from pricecast.operators.ingest import clean_panel
from pricecast.plans import jobs
from pricecast.sources import versions
from report_rows import LOAD, report, reports_frame

WEEKS = 30
LATER = LOAD + dt.timedelta(days=30)


def week(i):
    return str(dt.date(2019, 1, 6) + dt.timedelta(weeks=i))


def history(without=()):
    """Three regions with both types; made-up prices that differ everywhere."""
    rows = []
    for r, region in enumerate(["National", "North", "South"]):
        for i in range(WEEKS):
            for t, kind in enumerate(["conventional", "organic"]):
                if (region, i, kind) not in without:
                    rows.append(report(1000 * r + 10 * i + t, week(i), region, kind, price=1 + r + i * 0.13 + t * 0.5, volume=50.0 + 7 * i + r))
    return rows


def refreshed(spark, out, first, late):
    """Rows that the update wrote, rows that differ from the table before it, and the table as read."""
    jobs.run_ingest(reports_frame(spark, first), out)
    jobs.write_feature_table(spark, out)
    before = set(jobs.read_feature_table(spark, out).collect())
    jobs.merge_late_reports(spark, reports_frame(spark, late), out)
    jobs.update_feature_table(spark, out)
    after = set(jobs.read_feature_table(spark, out).collect())
    assert after == set(build_features(clean_panel(reports_frame(spark, first + late))).collect())
    last = versions.commits(spark, f"{out}/features")[-1]
    written = set(spark.read.parquet(f"{out}/features/data/{last.folder}").select("Date", "Region", "Type").collect())
    return written, {r[:3] for r in after - before}


@pytest.mark.parametrize(
    "missing, most_written",
    [
        # A new week of the lender: its own series up to the farthest look-back, and five weeks of the others.
        ([("National", 10, "conventional"), ("National", 10, "organic")], 2 * 16 + 2 * 2 * 5),
        ([("North", 10, "organic")], 2 * 16),
        ([("North", 0, "organic"), ("North", 0, "conventional")], 2 * WEEKS),
        ([("South", WEEKS - 1, "organic")], 1),
    ],
)
def test_a_late_week_rewrites_only_rows_that_it_can_change(spark, scratch, missing, most_written):
    late = [r[:-1] + (LATER,) for r in history() if r not in history(without=missing)]
    written, differing = refreshed(spark, scratch, history(without=missing), late)
    assert differing <= {tuple(w) for w in written}
    assert len(written) <= most_written


def test_a_correction_reaches_its_lags_and_rolling_frames(spark, scratch):
    late = [report(9000, week(8), "National", "organic", price=9.5, loaded=LATER)]
    written, differing = refreshed(spark, scratch, history(), late)
    assert differing <= {tuple(w) for w in written}
    assert {str(w[0]) for w in written if w[1] == "North"} == {week(12)}
    own = {str(w[0]) for w in written if w[1] == "National"}
    assert own == {week(8), *(week(i) for i in range(12, 24))}


def test_an_update_left_out_after_a_merge_is_made_good(spark, scratch):
    first, late = history(without=[("North", 4, "organic")]), [report(9000, week(4), "North", "organic", loaded=LATER)]
    later = [report(9001, week(20), "South", "organic", price=3.3, loaded=LATER)]
    jobs.run_ingest(reports_frame(spark, first), scratch)
    jobs.write_feature_table(spark, scratch)
    jobs.merge_late_reports(spark, reports_frame(spark, late), scratch)
    # Stopped here: the features don't know of the first merge yet.
    for batch in (later, later):
        jobs.merge_late_reports(spark, reports_frame(spark, batch), scratch)
        jobs.update_feature_table(spark, scratch)
    expected = build_features(clean_panel(reports_frame(spark, first + late + later)))
    assert set(jobs.read_feature_table(spark, scratch).collect()) == set(expected.collect())


def test_a_new_ingest_replaces_the_panel(spark, scratch):
    jobs.run_ingest(reports_frame(spark, history()), scratch)
    read_before = jobs.read_panel(spark, scratch)
    jobs.run_ingest(reports_frame(spark, history()[:5]), scratch)
    assert jobs.read_panel(spark, scratch).count() == 5
    assert read_before.count() == len(history())


def test_many_partial_versions_are_joined_into_a_whole_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "MOST_PARTS", 3)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k int, v string")
    schema, table = rows((1, "a")).schema, f"{scratch}/table"
    versions.publish(rows((1, "a"), (2, "b")), table, whole=True)
    for i in range(4):
        versions.upsert(rows((2, f"new {i}"), (10 + i, "c")), table, schema, ("k",))
    found = {tuple(r) for r in versions.read_version(spark, table, schema, ("k",)).collect()}
    assert found == {(1, "a"), (2, "new 3"), (10, "c"), (11, "c"), (12, "c"), (13, "c")}
    assert sum(c.whole for c in versions.commits(spark, table)) == 2
    assert {tuple(r) for r in versions.read_version(spark, table, schema, ("k",), until=1).collect()} == {(1, "a"), (2, "b")}
