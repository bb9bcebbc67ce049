import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from orderlake.llm import golay, queries
from orderlake.llm.components import connected_components
from orderlake.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_groups(fingerprints: list[tuple]) -> list[tuple]:
    groups = {value: {value} for _, value in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 3 and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    ids_by_group = defaultdict(list)
    for doc_id, value in fingerprints:
        ids_by_group[min(groups[value])] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids_by_group[min(groups[value])], default=None))
        for doc_id, value in fingerprints
    ]


def test_golay_decode_corrects_any_three_bit_errors():
    words = np.arange(0, 1 << 23, 97)
    codewords = words[golay._syndromes(words) == 0]
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(23), 3)]
    )
    assert len(codewords) > 20
    assert (golay.decode(codewords[:, None] ^ errors) == codewords[:, None] >> 11).all()


@pytest.mark.parametrize(
    "centre",
    [
        0,
        -1,
        *(to_signed_int64(random.Random(seed).getrandbits(64)) for seed in range(4)),
    ],
)
def test_fingerprints_within_hamming_distance_three_share_blocking_key(centre):
    flip_masks = [
        to_signed_int64(sum(1 << bit for bit in bits))
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    row_indices, keys = map(
        np.concatenate,
        zip(*golay.generate_blocking_keys(centre ^ np.array(flip_masks))),
    )
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )


def test_dense_clusters_and_chains_match_brute_force_across_tiles(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    chain_value = rng.getrandbits(64)
    values = []
    for _ in range(200):
        values.append(centre ^ sum(1 << bit for bit in rng.sample(range(22), 5)))
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([3] * 9 + [4]))
        )
        values.append(chain_value)
    fingerprints = list(zip(rng.sample(range(10_000), len(values)), values))
    df = spark.createDataFrame(
        [(i, to_signed_int64(value)) for i, value in fingerprints],
        "doc_id long, fingerprint long",
    )
    expected = {
        (to_signed_int64(value), group)
        for _, value, group in brute_force_groups(fingerprints)
    }
    assert_rows_equal(cluster_fingerprints(df, tile_size=16), list(expected))


def test_connected_components_merges_star_graph_and_ignores_self_loops(spark):
    edges = [*((0, leaf) for leaf in range(1, 300)), (500, 500), (600, 601), (601, 600)]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert len({roots.get(node, node) for node in range(300)}) == 1
    assert 500 not in roots and roots.get(600, 600) == roots.get(601, 601) >= 600


def test_find_near_duplicates_matches_brute_force_on_edge_cases(spark):
    rows = [
        *build_edge_case_rows(),
        (99, generate_text(100, 60_000).upper() + " and more"),
    ]
    expected = brute_force_groups(
        [(row[0], compute_reference_fingerprint(row[1])) for row in rows]
    )
    assert (100, 99) in [(doc_id, group) for doc_id, _, group in expected]
    result = find_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        result,
        [(doc_id, to_signed_int64(value), group) for doc_id, value, group in expected],
    )


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    fingerprints = [
        (i, compute_reference_fingerprint(text))
        for i, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in brute_force_groups(fingerprints)
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 5000)
    short_text = generate_text(2, 50)
    rows = [
        (7, long_text),
        (3, long_text + " tail"),
        (5, short_text),
        (5, short_text),
        (8, None),
        (9, ""),
        (None, short_text),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 5, 8]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_max_distance_above_blocking_key_limit(spark):
    with pytest.raises(ValueError, match="3 bits"):
        cluster_fingerprints(
            spark.createDataFrame([], "doc_id long, fingerprint long"), max_distance=4
        )
