"""What changed between two versions of a table, and how to apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that was inserted, deleted or changed, with its old and new row.

    ``key`` must be unique and not NULL in both versions, which have the same columns.
    ``changed_columns`` names the columns that differ, in table order, and is NULL unless the row is in
    both versions. NULL equals NULL and NaN equals NaN. Equal rows give no row.
    """
    before, after = (version.select(key, F.struct(*old.columns).alias(name)) for version, name in ((old, "old"), (new, "new")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in old.columns if c != key]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(F.size(differing) > 0, "changed")
    return (before.join(after, key, "full_outer").withColumn("change", change).where("change is not null")
            .select(key, "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"), "old", "new"))


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new version of a table, from its old one and the changes between them."""
    kept = old.join(changes.select(key), key, "left_anti").select(old.columns)
    return kept.unionByName(changes.where("new is not null").select("new.*"))
