import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from moneytrail.llm import jobs, simhash
from moneytrail.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from moneytrail.storage.scratch import ScratchSpace
from tests.llm.corpora import (
    make_documents_df,
    intact,
    random_text,
    split_words,
    read_table_rows,
    table,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def partition(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, radius):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    is_near = np.bitwise_count(bits[:, None] ^ bits) <= radius
    return [(fingerprints[i], fingerprints[j]) for i, j in np.argwhere(is_near)]


def test_sample_report_matches_reference(spark, sample_dataset):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(sample_dataset)
    }
    components = partition(
        fingerprints.values(), brute_force_near_pairs(list(fingerprints.values()), 2)
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other
                for other in fingerprints
                if fingerprints[other] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, jobs.near_duplicate_components(spark, sample_dataset).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_mask in (0, covering_masks(0, radius)[-1]):
        masks, free_bits = covering_masks(fixed_mask, radius), [
            bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(
            mask & fixed_mask == fixed_mask and (mask != fixed_mask or not free_bits)
            for mask in masks
        )
        for flipped_bits in combinations(free_bits, radius):
            assert any(
                not mask & sum(1 << bit for bit in flipped_bits) for mask in masks
            )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("radius", [2, 3])
def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 8)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(30, 64), rng.randrange(2, 6)))
        for _ in range(900)
    ]
    fingerprints = list({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    with ScratchSpace(spark) as scratch:
        edges = link_fingerprints(
            table(spark, zip(fingerprints), "fingerprint long"), radius, scratch
        ).collect()
    expected = partition(fingerprints, brute_force_near_pairs(fingerprints, radius))
    assert partition(fingerprints, edges) == expected
    assert 2 < len(set(map(min, expected.values()))) < len(fingerprints)


class TestEdgeCases:
    LONG = random_text(1, 100_000)
    ROWS = [
        (4, None),
        (3, ""),
        (5, " \n"),
        (6, "Two Words"),
        (6, "Two Words"),
        (7, "two\twords"),
        (None, "two words"),
    ]
    ROWS += [
        (None, "alone É"),
        (8, "alone é"),
        (8, "same id, other text"),
        (10, LONG),
        (9, f"{LONG} more"),
    ]

    def test_assigns_component_ids(self, spark):
        rows = intact(find_near_duplicates(make_documents_df(spark, self.ROWS)))
        assert all(
            row.fingerprint % 2**64 == reference_fingerprint(row.text) for row in rows
        )
        expected = zip(
            [doc_id for doc_id, _ in self.ROWS], [3, 3, 3, 6, 6, 6, 6, None, 8, 8, 9, 9]
        )
        assert Counter((row.doc_id, row.component_id) for row in rows) == Counter(
            expected
        )

    def test_keeps_one_row_per_component(self, spark):
        docs = make_documents_df(spark, self.ROWS)
        deduplicated_df = drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert Counter(row.doc_id for row in intact(deduplicated_df)) == Counter(
            [3, 6, None, 8, 8, 9]
        )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
