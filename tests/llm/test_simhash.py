"""SimHash fingerprints match a bitwise reference, and near-duplicate groups match an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dinemart.llm.pivot_tables import (
    PIVOTS,
    PivotTable,
    find_hamming_edges,
    routing_masks,
)
from dinemart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.texts import make_df, make_edge_case_documents, make_prose


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def close_pairs(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def flip_random_bits(rng, value, num_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


def make_near_duplicates():
    return [
        (100 + n, f"{make_prose(7 + n % 2, 900)} {make_prose(n, n)}") for n in range(30)
    ]


def test_near_duplicate_groups_match_brute_force(documents):
    rows = make_edge_case_documents() + make_near_duplicates()
    hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_components(
        {value for _, value in hashes}, close_pairs({value for _, value in hashes}, 4)
    )
    assert max(map(len, components.values())) > 3
    expected = [
        (
            doc_id,
            value,
            min(
                (i for i, v in hashes if v in components[value] and i is not None),
                default=None,
            ),
        )
        for doc_id, value in hashes
    ]
    assert_same_rows(near_duplicate_groups(documents(rows)), expected)

    deduped_df = drop_near_duplicates(documents(rows))
    assert deduped_df.columns == documents([]).columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        {components[value]: (min_id,) for _, value, min_id in expected}.values(),
    )


@pytest.mark.parametrize(("distance", "cell_size"), [(4, 16), (7, 1024)])
def test_hamming_edges_preserve_components_across_cells_and_under_skew(
    spark, distance, cell_size
):
    rng = random.Random(0)
    originals = [to_signed_int64(rng.getrandbits(64)) for _ in range(200)]
    perturbed = [
        flip_random_bits(rng, value, distance + n % 2)
        for n, value in enumerate(originals)
    ]
    values = {
        *originals,
        *perturbed,
        *(flip_random_bits(rng, originals[0], rng.randrange(7)) for _ in range(400)),
    }
    edges = find_hamming_edges(
        make_df(spark, zip(values), "fingerprint long"), distance, cell_size=cell_size
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, close_pairs(values, distance)
    )


def test_pivots_prune_nearly_all_unrelated_pairs():
    values = np.random.default_rng(1).integers(0, 2**64, 2000 + PIVOTS, np.uint64)
    assert (
        sum(
            len(left)
            for left, _ in PivotTable(values[PIVOTS:], values[:PIVOTS], 4).survivors()
        )
        < 20
    )


@pytest.mark.parametrize("cells", [1, 10**5, 10**8])
def test_close_fingerprints_share_a_cell_at_any_corpus_size(cells):
    rng = random.Random(2)
    masks = routing_masks(4, cells)
    assert all(
        any(not mask & diff for mask in masks)
        for diff in (flip_random_bits(rng, 0, 4) for _ in range(2000))
    )
    assert all(2 ** (mask % 2**64).bit_count() >= cells for mask in masks)


def test_empty_input_returns_no_groups(documents):
    assert near_duplicate_groups(documents([])).isEmpty()
