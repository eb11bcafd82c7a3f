"""Test exact and near-duplicate detection against dictionary-based and all-pairs reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from fitloom.llm import queries, sql
from fitloom.llm.components import connected_components
from fitloom.llm.exact_dedup import drop_exact_copies, exact_duplicate_groups
from fitloom.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from fitloom.sources.tables import create_local_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    sha256,
    count_values,
)


def expected_groups(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = Counter()
    for content, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            expected[
                doc_id, keep_id, len(ids), index == ids.index(keep_id), sha256(content)
            ] += 1
    return expected


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_components(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return find_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def expected_components(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = find_hamming_components(fingerprints)
    ids = defaultdict(set)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids[components[fingerprint]] |= {doc_id} - {None}
    return [
        (doc_id, fingerprint, min(ids[components[fingerprint]], default=None))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_exact_duplicate_groups_match_reference(spark, corpus_rows, keep, pick):
    assert count_values(
        exact_duplicate_groups(make_documents_df(spark, corpus_rows), keep)
    ) == expected_groups(corpus_rows, pick)


def test_exact_duplicate_groups_handle_skew_and_shared_prefixes(spark):
    rows = [
        (
            n,
            (PASSAGE, f"{PASSAGE[:-3]}{n % 499:03}", generate_text(n % 1_000, 9))[
                n % 3
            ],
        )
        for n in range(6_000)
    ]
    assert count_values(
        exact_duplicate_groups(make_documents_df(spark, rows))
    ) == expected_groups(rows, min)


def test_exact_dedup_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, medium_dir), medium_dir, sql.EXACT_DUPLICATE_GROUPS
    )


def test_exact_dedup_keeps_one_unchanged_row_per_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_counts = count_values(drop_exact_copies(docs_df))
    assert deduped_counts <= count_values(docs_df)
    assert Counter(row[0] for row in deduped_counts.elements()) == Counter(
        doc_id
        for doc_id, _, _, is_kept, _ in expected_groups(EDGE_CASE_ROWS, min)
        if is_kept
    )


def test_near_duplicate_groups_match_reference(spark, corpus_rows):
    expected = Counter(
        (doc_id, to_signed_int64(fingerprint), min_id)
        for doc_id, fingerprint, min_id in expected_components(corpus_rows)
    )
    assert (
        count_values(near_duplicate_groups(make_documents_df(spark, corpus_rows)))
        == expected
    )


def test_near_dedup_query_matches_reference(spark, medium_dir, realistic_rows):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in expected_components(realistic_rows)
    )
    assert count_values(queries.simhash_near_dedup(spark, medium_dir)) == expected


def test_near_dedup_keeps_one_unchanged_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_counts = count_values(drop_near_duplicates(docs_df))
    components = find_hamming_components([simhash(text) for _, text in EDGE_CASE_ROWS])
    assert deduped_counts <= count_values(docs_df)
    assert Counter(
        components[simhash(row[1])] for row in deduped_counts.elements()
    ) == Counter(set(components.values()))


@pytest.mark.parametrize(
    ("distance", "segments", "tile_side"),
    [(3, 2, 1024), (3, 2, 16), (3, 4, 64), (6, 3, 64)],
)
def test_hamming_edges_give_same_components_as_all_pairs(
    spark, distance, segments, tile_side
):
    rng = random.Random(segments)
    base_fingerprints = [0, 2**63, rng.getrandbits(64)]
    flip_masks = [
        sum(2**bit for bit in rng.sample(range(3, 64, 4), rng.randrange(8)))
        for _ in range(900)
    ]
    fingerprints = [
        to_signed_int64(rng.choice(base_fingerprints) ^ mask) for mask in flip_masks
    ]
    fingerprints_df = create_local_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = count_values(
        find_hamming_edges(fingerprints_df, distance, segments, tile_side)
    )
    assert find_components(fingerprints, edges) == find_hamming_components(
        fingerprints, distance
    )


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    fingerprints_df = spark.range(2**12).selectExpr("id AS fingerprint")
    close_pair_count = 2**12 * (12 + 66 + 220) // 2
    assert find_hamming_edges(fingerprints_df, 3, 2).count() < close_pair_count / 5


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (-1, node) for node in range(1_000, 1_300)
    ]
    members = defaultdict(set)
    for node, component in count_values(
        connected_components(
            create_local_table(spark, edges, "source long, target long")
        )
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        set(range(201)),
        {-1, *range(1_000, 1_300)},
    ]
