"""What changed in the import tables since an earlier build."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.plans.batch import build_all

ROW_KEY = ["company_id", "full_address"]


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two import tables that differ, paired by company and address:
    ``change`` is 'new', 'removed' or 'changed', ``changed_columns`` names the
    columns with other values, and the rest is the new row, or the removed one."""
    cells = [c for c in new.columns if c not in ROW_KEY]
    row = F.struct(*cells)
    pairs = old.select(*ROW_KEY, row.alias("old")).join(new.select(*ROW_KEY, row.alias("new")), ROW_KEY, "full")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in cells]))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    change = F.when(added, "new").when(removed, "removed").when(F.size(differ) > 0, "changed")
    columns = F.when(change == "changed", differ).otherwise(F.array().cast("array<string>"))
    return pairs.select(
        *ROW_KEY, change.alias("change"), columns.alias("changed_columns"), F.coalesce("new", "old").alias("row"),
    ).where(F.col("change").isNotNull()).select(*ROW_KEY, "change", "changed_columns", "row.*")


def import_changes(
    props: DataFrame, contacts: DataFrame, listing: DataFrame, template: Sequence[str], since: str, max_sellers: int = 5
) -> DataFrame:
    """Changes between the build from all lines and the build from the lines of
    files that were listed before ``since``."""
    known = listing.where(F.col("listed_at") < F.lit(since).cast("timestamp")).select("file_id")
    earlier = [df.join(known, "file_id", "left_semi") for df in (props, contacts)]
    return table_changes(build_all(*earlier, template, max_sellers), build_all(props, contacts, template, max_sellers))
