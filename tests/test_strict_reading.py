"""Numbers, times and CSV cells that only look readable, and uploads in parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadsmith.functions import text as T


def test_only_decimal_text_is_a_number(spark):
    texts = ["12d", "0x1p3", "12.9", "9007199254740993", "1f", "1.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(T.contact_sort_id("t"), T.truthy_flag("t")).collect()
    assert [r[0] for r in rows] == [0, 0, 12, 9007199254740993, 0, 1]
    assert [r[1] for r in rows] == [False] * 5 + [True]


def test_a_time_without_a_date_is_unreadable(spark):
    as_of = F.lit("2026-01-01 00:00:00").cast("timestamp")
    assert spark.range(1).select(T.parse_timestamp(F.lit("12:30"), as_of) == as_of).first()[0]
