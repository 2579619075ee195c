import os
import random


from pricecast.operators import ingest, requests
from pricecast.schema import WEEKLY_REPORTS_SCHEMA
from pricecast.sources import  read_weekly_reports
from pricecast.streaming import ingest as stream_ingest


def split_into_files(df, folder, parts, seed):
    """Write rows in a shuffled order as several files, to arrive in many batches."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // parts + 1)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


def test_stream_upsert_equals_batch_for_any_split(spark, sf001, scratch):
    reports = read_weekly_reports(spark, sf001)
    expected = sorted(ingest.clean_panel(reports).collect())
    for parts, seed in ((1, 0), (5, 1)):
        src = split_into_files(reports, f"{scratch}/src{parts}", parts, seed)
        root, ck = f"{scratch}/out{parts}", f"{scratch}/ck{parts}"
        stream = spark.readStream.schema(WEEKLY_REPORTS_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
        stream_ingest.run_report_ingest(stream, root, ck).awaitTermination()
        assert sorted(stream_ingest.read_panel_table(spark, root).collect()) == expected
        # Replaying a batch rewrites the same partitions and changes nothing.
        batch = spark.read.parquet(f"{src}/part000")
        stream_ingest.merge_report_batch(batch, 0, root)
        assert sorted(stream_ingest.read_panel_table(spark, root).collect()) == expected
    bad = stream_ingest.read_quarantine_table(spark, f"{scratch}/out5").select("report_id").distinct().count()
    assert bad == ingest.quarantine(reports).count()
