"""Compute and apply field-level diffs between two exports of a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.lookups import Export

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def diff_lookups(old: DataFrame, new: DataFrame, spec: Export) -> DataFrame:
    """Return one row per field of each ``added`` or ``removed`` key, and one row per ``changed`` field."""

    def pack_fields(lookup: DataFrame, alias: str) -> DataFrame:
        return lookup.select(
            F.col(spec.key).alias("entity_key"), F.struct(*spec.fields).alias(alias)
        )

    field_diffs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"old.{name}").alias("old_value"),
            F.col(f"new.{name}").alias("new_value"),
        )
        for name in spec.fields
    ]
    change_type = (
        F.when(F.col("old").isNull(), ADDED)
        .when(F.col("new").isNull(), REMOVED)
        .otherwise(CHANGED)
    )
    return (
        pack_fields(old, "old")
        .join(pack_fields(new, "new"), "entity_key", "full")
        .select(
            "entity_key", change_type.alias("change"), F.inline(F.array(*field_diffs))
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            F.lit(spec.entity).alias("entity"),
            "entity_key",
            "field",
            "change",
            "old_value",
            "new_value",
        )
    )


def apply_changes(lookup: DataFrame, changes: DataFrame, spec: Export) -> DataFrame:
    """Apply the inserts, updates and deletes produced by ``diff_lookups`` to a lookup table."""
    new_values = [
        F.max(F.when(F.col("field") == name, F.col("new_value"))).alias(f"new_{name}")
        for name in spec.fields
    ]
    changes_by_key = (
        changes.filter(F.col("entity") == spec.entity)
        .groupBy(F.col("entity_key").alias(spec.key))
        .agg(F.max("change").alias("change"), *new_values)
    )
    return (
        lookup.join(changes_by_key, spec.key, "full")
        .filter(~F.col("change").eqNullSafe(REMOVED))
        .select(
            spec.key,
            *[F.coalesce(f"new_{name}", name).alias(name) for name in spec.fields],
        )
    )
