from pyspark.sql import functions as F

from pricecast.operators.features import build_features
from pricecast.operators.ingest import clean_panel
from pricecast.plans import jobs
from pricecast.plans.training import training_rows
from pricecast.sources import read_weekly_reports


def test_ingest_rerun_leaves_same_tables(spark, sf001, scratch):
    reports = read_weekly_reports(spark, sf001)
    jobs.run_ingest(reports, scratch)
    first = sorted(jobs.read_panel(spark, scratch).drop("report_id").collect())
    jobs.run_ingest(reports, scratch)
    assert sorted(jobs.read_panel(spark, scratch).drop("report_id").collect()) == first
    assert len(first) == clean_panel(reports).count()


def test_incremental_refresh_equals_full_rebuild(spark, sf001, scratch):
    reports = read_weekly_reports(spark, sf001)
    got = jobs.refresh_features(spark, reports, scratch, "2020-06-30 00:00:00")
    want = build_features(clean_panel(reports))
    assert sorted(got.collect()) == sorted(want.collect())
    again = jobs.refresh_features(spark, reports, scratch, "2020-06-30 00:00:00")
    assert sorted(again.collect()) == sorted(want.collect())


def test_training_job_registers_each_run_once(spark, sf001, scratch):
    rows = training_rows(spark, sf001).where(F.col("Region").isin("Barbarbar", "National"))
    rows = rows.withColumn("n_estimators", F.lit(15)).withColumn("max_depth", F.lit(3))
    registry = f"{scratch}/registry"
    s1 = jobs.run_training(spark, rows, registry, f"{scratch}/out", "exp", "t1", registered_at="2021-01-01 00:00:00")
    assert sorted(r.model_version for r in s1.collect()) == [1, 1]
    jobs.run_training(spark, rows, registry, f"{scratch}/out", "exp", "t1", registered_at="2021-01-01 00:00:00")
    reg = spark.read.parquet(registry)
    assert reg.count() == 2
    s2 = jobs.run_training(spark, rows, registry, f"{scratch}/out", "exp", "t2", registered_at="2021-01-02 00:00:00")
    assert sorted(r.model_version for r in s2.collect()) == [2, 2]
    assert spark.read.parquet(registry).count() == 4
    # Repeating the first run keeps its version and registers nothing.
    again = jobs.run_training(spark, rows, registry, f"{scratch}/out", "exp", "t1", registered_at="2021-01-03 00:00:00")
    assert sorted(r.model_version for r in again.collect()) == [1, 1]
    assert spark.read.parquet(registry).count() == 4
    metrics = spark.read.parquet(f"{scratch}/out/run_metrics").collect()
    assert len(metrics) == 8 and all(m.value is None or m.value >= 0 for m in metrics)
    trace = spark.read.parquet(f"{scratch}/out/forecast_trace").select("series").distinct().collect()
    assert {r.series for r in trace} == {"Train", "True", "Predicted"}


def test_trained_tree_models_serve_feature_rows(spark, sf001, scratch):
    from pricecast.models.boosting import BoostedTrees

    rows = training_rows(spark, sf001).where(F.col("Region").isin("Barbarbel", "National"))
    rows = rows.withColumn("n_estimators", F.lit(10)).withColumn("max_depth", F.lit(2))
    registry, out = f"{scratch}/registry", f"{scratch}/out"
    jobs.run_training(spark, rows, registry, out, "exp", "serve", registered_at="2021-01-01 00:00:00")
    feats = build_features(clean_panel(read_weekly_reports(spark, sf001)))
    scored = jobs.score_feature_rows_with_trees(spark, feats, registry).collect()
    assert {r.Region for r in scored} == {"Barbarbel", "National"}
    assert all(r.prediction is not None and r.model_version == 1 for r in scored)
    # The stored payload predicts the same values on the driver for one row.
    saved = spark.read.parquet(f"{out}/models").where("region = 'National'").collect()[0]
    model = BoostedTrees.from_json(saved.payload)
    one = feats.where("Region = 'National'").orderBy("Date", "Type").limit(1).toPandas()
    import numpy as np

    x = one[list(saved.feature_names)].astype("float64").to_numpy(dtype=float, na_value=np.nan)
    want = model.predict(x)[0]
    got = [r.prediction for r in scored if r.Region == "National" and r.Date == one["Date"].iloc[0] and r.Type == one["Type"].iloc[0]][0]
    assert abs(got - want) < 1e-9
