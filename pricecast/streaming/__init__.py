"""Structured Streaming jobs: report ingest as an upsert, and request scoring.

Both write through ``foreachBatch`` into tables partitioned by the micro-batch
id, overwriting only that batch's partitions, so a replayed batch rewrites
exactly what it wrote before. The checkpoint records which batches finished,
so a restart neither loses nor repeats input.
"""
