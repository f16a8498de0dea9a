"""Stages that add columns of their own to documents with any columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEEDED = ("doc_id", "text", "source")


def apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``stage`` makes of ``docs``, with the columns of ``docs``.
    While it works, columns that it doesn't need have other names, so that none
    of those it adds can clash with them."""
    names = [c if c in NEEDED else f"_own_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)
