"""Panel price forecasting on Spark.

Cleans weekly regional price reports into a keyed panel, rolls product types
up into combined measures, builds lag, auxiliary-region, calendar, trend,
rolling and indicator features for every series at once, fits and evaluates
one model per region, keeps runs and model versions in tables, and validates
and scores requests in batch or with Structured Streaming.

Every job is a DataFrame plan: key columns partition the work, so the same
code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
