"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)
from xxhash import xxh64_intdigest

from fitloom.functions.literals import array_literal
from fitloom.llm.components import connected_components
from fitloom.llm.corpus import Corpus
from fitloom.llm.tasks import map_rows, stored
from fitloom.operators.skew import lookup_join

BITS = 64
HASH_SEED = 42
TILE_SIZE = 1024


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For each row, returns ``doc_id``, its ``fingerprint`` as a signed 64-bit integer, and
    ``component_id``, the smallest id in its group. The result is exact for any value of ``segments``.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. A group whose ids are all null has a null ``component_id``. Other
    columns are ignored, and empty input returns no rows.
    """
    groups = _group_near_duplicates(
        Corpus.of(docs), shingle_words, max_distance, segments
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns."""
    corpus = Corpus.of(docs)
    return corpus.without(
        _group_near_duplicates(corpus, shingle_words, max_distance, segments).filter(
            "NOT kept"
        )
    )


def compute_simhash(content: bytes, shingle_words: int) -> int:
    """Return a fingerprint of the bits set in over half the XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connectivity as all pairs within ``max_distance``.

    Two matching fingerprints differ by at most ``max_distance // segments`` bits in some segment, so
    each is indexed in one bucket per segment and probes the buckets within that Hamming radius.
    Skewed buckets are split into member-by-probe tiles. Each tile verifies full distances and returns
    a spanning forest, so neither task size nor output size grows quadratically with group size.
    """
    if max_distance < 0 or not 1 <= segments <= BITS:
        raise ValueError(
            f"The distance must not be negative, and there must be 1 to {BITS} segments."
        )

    def verify_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for members, probes in rows:
            yield from _find_spanning_edges(
                np.sort(members), np.sort(probes), max_distance
            )

    tiles = _build_tiles(
        _explode_bucket_probes(fingerprints, max_distance, segments), tile_size
    )
    return map_rows(tiles, verify_candidates, "source long, target long")


def _explode_bucket_probes(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Explode each distinct ``fingerprint`` by probed ``segment`` and ``bucket``; ``is_member`` flags its own."""
    value, flip = col("fingerprint"), col("flip")
    masks = array_literal(
        _hamming_ball_masks(segments, max_distance // segments),
        "struct<segment: int, mask: long, flip: long>",
    )
    # Repartition explicitly: AQE would coalesce these small partitions without accounting for the explode.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes = (
        fingerprints.select(value)
        .distinct()
        .repartition(num_partitions)
        .select(value, inline(masks))
    )
    own_bucket = value.bitwiseAND(col("mask"))
    # Hamming distance is symmetric, so only the fingerprint with the higher segment value needs to probe.
    return probes.filter(own_bucket.bitwiseXOR(flip) <= own_bucket).select(
        "segment",
        own_bucket.bitwiseXOR(flip).alias("bucket"),
        "fingerprint",
        (flip == 0).alias("is_member"),
    )


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split buckets into tiles of about ``tile_size`` ``members`` and ``probes`` each.

    Every member-probe pair in a bucket appears in exactly one tile.
    """
    value = col("fingerprint")
    bucket_keys = ["segment", "bucket"]
    sizes = entries.groupBy(*bucket_keys).agg(
        count_if("is_member").alias("members"), F.count("*").alias("probes")
    )
    candidates = entries.join(
        stored(sizes.filter("members > 0 AND probes > 1")), bucket_keys
    )
    n_rows = ceil(col("members") / tile_size)
    n_cols = ceil(col("probes") / tile_size)

    def assign_tiles(
        count: Column, get_tile_id: Callable[[Column], Column], as_member: bool
    ) -> Column:
        indices = sequence(lit(0), count - 1)
        return transform(
            indices,
            lambda i: struct(
                get_tile_id(i).alias("tile"), lit(as_member).alias("as_member")
            ),
        )

    member_tiles = assign_tiles(
        n_cols,
        lambda column: pmod(F.hash(value), n_rows) * n_cols + column,
        as_member=True,
    )
    probe_tiles = assign_tiles(
        n_rows, lambda row: row * n_cols + pmod(F.hash(value), n_cols), as_member=False
    )
    assignments = when(col("is_member"), concat(member_tiles, probe_tiles)).otherwise(
        probe_tiles
    )
    tiles = candidates.select(*bucket_keys, value, inline(assignments)).groupBy(
        *bucket_keys, "tile"
    )
    members, probes = (
        collect_list(when(col("as_member") == is_member, value))
        for is_member in (True, False)
    )
    return tiles.agg(members.alias("members"), probes.alias("probes")).select(
        "members", "probes"
    )


def _group_near_duplicates(
    corpus: Corpus, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (serial, doc_id, compute_simhash(content, shingle_words))
            for serial, doc_id, content in rows
        )

    contents = corpus.texts().withColumn("text", col("text").cast("binary"))
    hashed = stored(
        map_rows(
            contents, compute_fingerprints, "serial long, doc_id long, fingerprint long"
        )
    )
    components = connected_components(
        find_hamming_edges(hashed, max_distance, segments)
    ).toDF("fingerprint", "component")

    min_ids = F.min("serial").alias("serial"), F.min("doc_id").alias("doc_id")
    distinct = hashed.groupBy("fingerprint").agg(*min_ids, F.count("*").alias("copies"))
    duplicates = distinct.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members = stored(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = (
        members.groupBy("component")
        .agg(*min_ids)
        .toDF("component", "leader", "leader_id")
    )
    group_lookup = stored(
        members.join(representatives, "component").select(
            "fingerprint", "leader", "leader_id"
        )
    )
    return lookup_join(hashed, group_lookup, "fingerprint", "left").select(
        *("serial", "doc_id", "fingerprint"),
        coalesce("leader_id", "doc_id").alias("component_id"),
        (coalesce("leader", "serial") == col("serial")).alias("kept"),
    )


def _hamming_ball_masks(segments: int, radius: int) -> Iterator[dict[str, int]]:
    """Yield each segment's bitmask with every XOR mask that flips at most ``radius`` of its bits."""

    def to_signed_mask(bits) -> int:
        return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)

    for segment in range(segments):
        bits = range(segment * BITS // segments, (segment + 1) * BITS // segments)
        for distance in range(radius + 1):
            for flipped in combinations(bits, distance):
                yield {
                    "segment": segment,
                    "mask": to_signed_mask(bits),
                    "flip": to_signed_mask(flipped),
                }


def _find_spanning_edges(
    members: np.ndarray, probes: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Run BFS over a tile's pairs within ``max_distance``, yielding an edge from each root to every node reached."""
    differences = members.astype(np.int64)[:, None] ^ probes.astype(np.int64)
    adjacency = (differences != 0) & (
        np.bitwise_count(differences.view(np.uint64)) <= max_distance
    )
    unvisited_members = adjacency.any(axis=1)
    unvisited_probes = np.ones(len(probes), bool)
    while unvisited_members.any():
        frontier = unvisited_members.nonzero()[0][:1]
        root = members[frontier].item()
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & unvisited_probes
            unvisited_members[frontier], unvisited_probes[reached] = False, False
            yield from (
                (root, node)
                for node in [*members[frontier].tolist(), *probes[reached].tolist()]
            )
            frontier = (
                adjacency[:, reached].any(axis=1) & unvisited_members
            ).nonzero()[0]
