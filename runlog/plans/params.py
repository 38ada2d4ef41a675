"""Parameters shared by the named reports.

Reports that look back from "now" take the snapshot time from the session
setting ``runlog.asOf`` (``YYYY-MM-DD HH:MM:SS``, UTC).  Without it they use
the end of the published sample snapshot, so that reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

SNAPSHOT_AS_OF = "2024-03-31 23:59:59"


def as_of(spark: SparkSession) -> dt.datetime:
    value = spark.conf.get("runlog.asOf", None) or SNAPSHOT_AS_OF
    return dt.datetime.fromisoformat(value)


def today(spark: SparkSession) -> dt.date:
    return as_of(spark).date()
