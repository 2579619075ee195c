"""Per-region model fitting and scoring on Spark.

Regions are independent and each holds at most two rows per week, so one
region's training rows always fit in one task. ``groupBy(Region)`` with
``applyInPandas`` spreads the regions over executors; the learner itself is a
small NumPy boosted-tree regressor in :mod:`pricecast.models.boosting`.
"""
