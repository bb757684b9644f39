"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from moneytrail.session import get_shuffle_partitions

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Hash at most this many numeric or timestamp columns into the salt, so wide columns can still be pruned.
SALT_COLUMNS = 3
# Fingerprints are 8 bytes each, so this caps the broadcast at 32 MB of data.
MAX_BROADCAST_FINGERPRINTS = 4_000_000


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size is that of the underlying files or cache. The result of a join counts as the product
    of its inputs, so an unmeasured one is never taken for small.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    frequencies_from: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Join a large ``facts`` table to a ``lookup`` with few rows per key; ``how`` must be an inner or left join.

    The lookup is broadcast if it is small enough. Otherwise, facts with a hot or null key are salted
    across several partitions, and only the lookup rows for hot keys are replicated. The salt hashes the
    input partition id and a few numeric or timestamp columns, so it spreads even identical rows and is
    stable across task retries.

    Key frequencies use the ``weight`` aggregate, or a row count by default. Pass ``frequencies_from``
    to compute them from a DataFrame that is cheaper to scan than ``facts``. They affect only partition
    balance, never the result.
    """
    on = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), on, how)

    num_partitions = get_shuffle_partitions(facts.sparkSession)
    by_key = (facts if frequencies_from is None else frequencies_from).groupBy(*on)
    hot_keys = F.broadcast(
        _find_hot_keys(
            by_key.agg((F.count("*") if weight is None else weight).alias("_rows")),
            on,
            num_partitions,
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    has_null_key = reduce(or_, [F.col(name).isNull() for name in on])
    salt_cols = [
        f.name
        for f in facts.schema
        if f.name not in on and isinstance(f.dataType, NumericType | TimestampType)
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *salt_cols[:SALT_COLUMNS])
    salt = F.pmod(
        row_hash, F.when(has_null_key, num_partitions).otherwise(num_salts)
    ).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    salted_facts = (
        facts.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_lookup = (
        lookup.join(hot_keys, on, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(
    key_counts: DataFrame, on: list[str], num_partitions: int
) -> DataFrame:
    """Return the most frequent keys, allocating ``num_partitions`` salt buckets in proportion to their counts.

    No bucket gets more than one partition's share of the rows, and keys with one bucket are not replicated.
    """
    top_keys = (
        key_counts.filter(F.col("_rows") > 0)
        .orderBy(F.desc("_rows"), *on)
        .limit(MAX_HOT_KEYS)
    )
    keys_with_total = top_keys.agg(
        F.collect_list(F.struct("*")).alias("_keys"), F.sum("_rows").alias("_total")
    )
    num_salts = F.ceil(F.col("_rows") / F.col("_total") * num_partitions).cast("int")
    return keys_with_total.select(F.inline("_keys"), "_total").select(
        *on, num_salts.alias("_salts")
    )


def prefilter_by_batch(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to a superset of the rows that match ``batch`` on the ``on`` columns.

    The batch's key fingerprints are broadcast and applied during the scan, so the table is not shuffled.
    The table is returned unchanged if the batch is too large or the table itself can be broadcast.
    """
    if can_broadcast(table) or batch.count() > MAX_BROADCAST_FINGERPRINTS:
        return table
    fingerprint = F.xxhash64(*on)
    batch_fingerprints = F.broadcast(batch.select(fingerprint.alias("_fingerprint")))
    return table.join(
        batch_fingerprints, fingerprint == F.col("_fingerprint"), "left_semi"
    )
