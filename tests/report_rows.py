"""Raw report rows for tests; all values are made up."""

from __future__ import annotations

import datetime as dt

from pricecast.schema import WEEKLY_REPORTS_SCHEMA

LOAD = dt.datetime(2020, 1, 1, 0, 0, 0)


def report(report_id, week, region, kind, price=1.0, volume=100.0, loaded=LOAD, **measures):
    """One raw weekly report row with sensible defaults for the other measures."""
    values = {
        "plu_4046": 10.0,
        "plu_4225": 20.0,
        "plu_4770": 30.0,
        "total_bags": 40.0,
        "small_bags": 25.0,
        "large_bags": 10.0,
        "xlarge_bags": 5.0,
    }
    values.update(measures)
    return (
        report_id,
        week,
        price,
        volume,
        values["plu_4046"],
        values["plu_4225"],
        values["plu_4770"],
        values["total_bags"],
        values["small_bags"],
        values["large_bags"],
        values["xlarge_bags"],
        kind,
        None,
        region,
        loaded,
    )


def reports_frame(spark, rows):
    return spark.createDataFrame(rows, WEEKLY_REPORTS_SCHEMA)
