"""Jobs over a data folder: each function takes (spark, data_dir) and returns a
DataFrame, reading the tables it needs from ``<data_dir>/<table>.parquet``.
Writers that persist tables live in :mod:`pricecast.plans.jobs`."""
