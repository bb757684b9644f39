"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family is a set of bit masks in which any ``radius`` bits are all cleared by at least one
mask. Two fingerprints within that Hamming distance therefore collide under some mask, so there are no
false negatives. See Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002),
and Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moneytrail.graph.components import scoped_connected_components
from moneytrail.llm.corpus import (
    annotate,
    constant_array,
    doc_key,
    filter_by_annotations,
    text_or_empty,
    working_tables,
)
from moneytrail.llm.workers import apply_text_udf
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize

HASH_SEED = 42
# Maximum bucket size for pairwise fingerprint comparison; larger buckets are split further.
MAX_BUCKET = 256
MAX_RADIUS = 8
_ALL_BITS = 2**64 - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Add each text's 64-bit ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``radius`` are connected. Texts with no words, including nulls,
    have fingerprint 0 and are matched as usual. A component in which all ids are null has a null id.
    """
    with working_tables(docs.sparkSession) as scratch:
        members = _assign_groups(docs, shingle_words, radius, scratch)
        component_ids = scratch.save(
            members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
        )
        annotations = materialize(
            join_lookup(members, component_ids, "group").select(
                "doc", "fingerprint", "component_id"
            )
        )
    return annotate(
        docs,
        annotations,
        lambda annotation, _: {
            name: annotation[name] for name in ("fingerprint", "component_id")
        },
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row with the minimum id per component. Exact duplicate rows are also removed."""
    with working_tables(docs.sparkSession) as scratch:
        members = _assign_groups(docs, shingle_words, radius, scratch)
        components = members.groupBy("group").agg(
            F.min("doc").alias("first"), F.sum("rows").alias("rows")
        )
        duplicates = join_lookup(
            members,
            scratch.save(components.filter(F.col("rows") > 1).drop("rows")),
            "group",
        )
        annotations = materialize(
            duplicates.select(
                "doc", "rows", (F.col("doc") == F.col("first")).alias("is_first")
            )
        )

    def should_keep(annotation: Column, duplicate_index: Column) -> Column:
        return annotation.isNull() | (annotation["is_first"] & (duplicate_index == 0))

    return filter_by_annotations(docs, annotations, should_keep, counted_in="rows")


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def covering_masks(known: int, radius: int) -> list[int]:
    """Return masks extending ``known`` such that any ``radius`` of the other bits are all cleared by some mask.

    Each free bit is assigned a nonzero binary vector of length ``radius + 1``. The mask for a vector v
    sets the bits whose vector has an odd dot product with v. For any ``radius`` vectors, some nonzero v
    is orthogonal to all of them. Unit vectors are assigned first so that every mask sets a new bit.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not known >> bit & 1]
    masks = []
    for mask_vector in vectors:
        selected_bits = [
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & mask_vector).bit_count() % 2
        ]
        masks.append(
            known | sum(-(1 << bit) if bit == 63 else 1 << bit for bit in selected_bits)
        )
    return masks


def link_fingerprints(
    fingerprints: DataFrame, radius: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values with the same connectivity as all pairs within ``radius``.

    A bucket holds the fingerprints that collide under one mask. Small buckets emit a spanning forest of
    their matches. Oversized buckets are split with a new covering family that halves the masked-out bits.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    edge_dfs, masks = [], [0]
    pending_df = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while masks:
        refined_masks = [
            constant_array(covering_masks(mask, radius), "long") for mask in masks
        ]
        mask_map = F.map_from_arrays(
            constant_array(masks, "long"), F.array(*refined_masks)
        )
        entries = pending_df.select(
            "fingerprint", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

        bucket_sizes = entries.groupBy("mask", "key").count().filter(F.col("count") > 1)
        is_oversized = F.col("count") > MAX_BUCKET
        bucket_sizes, masks = scratch.save_and_measure(
            bucket_sizes, F.collect_set(F.when(is_oversized, F.col("mask")))
        )
        collisions = join_lookup(entries, bucket_sizes, ["mask", "key"])
        if masks:
            collisions = scratch.save(collisions)
            pending_df = scratch.save(
                collisions.filter(is_oversized).select("fingerprint", "mask").distinct()
            )
        buckets = (
            collisions.filter(~is_oversized)
            .groupBy("mask", "key")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        edge_dfs.append(
            buckets.select(
                F.inline_outer(_spanning_forest_edges(F.col("members"), radius))
            ).dropna()
        )
    return reduce(DataFrame.union, edge_dfs)


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each document with its fingerprint and ``group``. Fingerprints are deduplicated before matching."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = apply_text_udf(
        partial(fingerprint_of, shingle_words=shingle_words), "long", text_or_empty()
    )
    hashed_df = docs.select(
        doc_key().alias("doc"), "doc_id", fingerprint.alias("fingerprint")
    )
    hashed_df = scratch.save(
        hashed_df.groupBy(*hashed_df.columns).agg(F.count("*").alias("rows"))
    )
    edges = link_fingerprints(
        scratch.save(hashed_df.select("fingerprint").distinct()), radius, scratch
    )
    components = scratch.save(
        scoped_connected_components(scratch, edges).toDF("fingerprint", "group")
    )
    members = join_lookup(hashed_df, components, "fingerprint", "left")
    return scratch.save(members.withColumn("group", F.coalesce("group", "fingerprint")))


def _spanning_forest_edges(members: Column, radius: int) -> Column:
    def process_batch(buckets: pa.Array) -> pa.Array:
        edge_type = pa.struct([("src", pa.int64()), ("dst", pa.int64())])
        return pa.array(
            [list(_spanning_forest(bucket.as_py(), radius)) for bucket in buckets],
            pa.list_(edge_type),
        )

    return F.arrow_udf(process_batch, "array<struct<src: long, dst: long>>")(members)


def _spanning_forest(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield edges from each component's minimum to its other members; neighbours differ by at most ``radius`` bits."""
    unvisited = set(members)
    while unvisited:
        root = min(unvisited)
        unvisited.remove(root)
        frontier = [root]
        while frontier:
            current = frontier.pop()
            neighbours = [
                other
                for other in unvisited
                if ((other ^ current) & _ALL_BITS).bit_count() <= radius
            ]
            unvisited.difference_update(neighbours)
            frontier += neighbours
            yield from ((root, other) for other in neighbours)
