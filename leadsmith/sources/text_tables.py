"""CSV files whose rows differ in their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv_cells(rows: DataFrame, owner: str, part: str, order_col: str, rows_per_part: int, folder: str) -> None:
    """One CSV file per ``part`` of an ``owner``, in the owner's folder: the
    ``cells`` (array of text, null as '') in ``order_col`` order, so the first
    row of each part is its header.  All files of the owners present are replaced.

    Every part but an owner's last has ``rows_per_part`` rows, its header
    included; that keeps parts apart that one task writes."""
    quoted = lambda v: F.when(v.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
    line = F.array_join(F.transform("cells", lambda v: quoted(F.coalesce(v, F.lit("")))), ",")
    ordered = rows.repartition(owner, part).sortWithinPartitions(owner, part, order_col)
    ordered.select(owner, line.alias("value")).write.mode("overwrite").partitionBy(owner).option(
        "partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_part).text(folder)
