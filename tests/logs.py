"""Building small logs in the envelope schema for tests."""

from __future__ import annotations

import datetime as dt

from hushflow.schemas import ENVELOPE, ORDER_REQUESTS

BASE = dt.datetime(2026, 5, 24, tzinfo=dt.timezone.utc)


def at(hh: int, mm: int = 0, ss: int = 0) -> dt.datetime:
    return BASE.replace(hour=hh, minute=mm, second=ss)


def log_df(spark, records):
    """records: (key, value, partition, seq, ts) tuples; headers empty."""
    rows = [(k, v, p, s, t, []) for k, v, p, s, t in records]
    return spark.createDataFrame(rows, ENVELOPE)


def rule_log(spark, changes):
    """changes: (key, value) in log order, one minute apart from 09:00."""
    return log_df(spark, [(k, v, 0, i, at(9, i)) for i, (k, v) in enumerate(changes)])


def requests_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_REQUESTS)


def write_log(df, path):
    df.write.mode("append").parquet(path)
