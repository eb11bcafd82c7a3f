"""Detect benchmark contamination in documents using only built-in Spark functions.

The containment of an item in a document is the fraction of the item's distinct word shingles that
appear in the document. Unlike Jaccard similarity, it does not decrease with document length.

Items are partitioned by size, in powers of two, and indexed by their bottom-k MinHash sketch. Each
partition derives k from its upper size bound, so that a sketch is larger than the number of shingles
a match may be missing. Every match therefore hits the sketch, and there are no false negatives.

This holds for any shingle ordering. Shingles shared by many items, such as template boilerplate,
sort last; otherwise every document containing such a phrase would be paired with every item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fitloom.functions.text import lower_case
from fitloom.llm.corpus import Corpus, text_or_empty
from fitloom.llm.tasks import stored
from fitloom.operators.skew import lookup_join

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Require several sketch hits, if the item is long enough, so that one common phrase does not produce a candidate.
MIN_SKETCH_HITS = 3
MAX_ITEMS_PER_RARE_SHINGLE = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find all pairs of document and benchmark item (``item_id``, ``text``) with containment of at least ``threshold``.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``, all
    exact. Words are lowercased runs of letters and digits, so punctuation and whitespace do not
    affect matching. A text with fewer than ``shingle_words`` words forms a single shingle and only
    matches a text with exactly those words. Null texts and texts without words never match.

    Duplicate items count once; duplicate documents are reported separately. Ids may be null. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    return _find_containment_matches(
        Corpus.of(docs), benchmark, shingle_words, threshold
    ).drop("serial")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, returning the rest unchanged with all columns."""
    corpus = Corpus.of(docs)
    return corpus.without(
        _find_containment_matches(corpus, benchmark, shingle_words, threshold)
    )


def _find_containment_matches(
    corpus: Corpus, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    item_key = sha2(text_or_empty("text"), 256).alias("item")
    items = benchmark.select(item_key, text_or_empty("text").alias("text"))
    item_shingles = stored(_explode_shingles(items, ["item"], shingle_words).distinct())

    sketches = stored(_build_sketches(item_shingles, threshold))
    hits = lookup_join(
        _explode_shingles(corpus.texts(), ["serial"], shingle_words).drop("shingle"),
        sketches,
        "hash",
    )
    hit_counts = hits.groupBy("serial", "item", "size", "needed_hits").agg(
        count_distinct("hash").alias("hits")
    )
    candidates = stored(
        hit_counts.filter("hits >= needed_hits").select("serial", "item", "size")
    )

    # Verify candidates on the shingle text. Hashes only filter out shingles absent from every item before the shuffle.
    doc_shingles = _explode_shingles(
        corpus.texts_of(candidates), ["serial", "doc_id"], shingle_words
    )
    hit_shingles = (
        lookup_join(doc_shingles, item_shingles.select("hash").distinct(), "hash")
        .drop("hash")
        .distinct()
    )
    target_shingles = lookup_join(candidates, item_shingles.drop("hash"), "item")
    overlap = (
        target_shingles.join(hit_shingles, ["serial", "shingle"])
        .groupBy("serial", "doc_id", "item", "size")
        .count()
    )

    containment = col("count") / col("size")
    matches = lookup_join(
        overlap.filter(containment >= threshold),
        benchmark.select(item_key, "item_id").distinct(),
        "item",
    )
    return matches.select(
        *("serial", "doc_id", "item_id"),
        col("count").alias("shared_shingles"),
        col("size").alias("item_shingles"),
        containment.alias("containment"),
    )


def _build_sketches(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with the item's ``size`` and the hits required to match."""
    frequent_hashes = stored(
        item_shingles.groupBy("hash")
        .count()
        .filter(col("count") > MAX_ITEMS_PER_RARE_SHINGLE)
    )
    with_frequency = lookup_join(
        item_shingles.drop("shingle"), frequent_hashes, "hash", "left"
    )
    hashes = sort_array(collect_list(struct(zeroifnull("count"), "hash")))[
        "hash"
    ].alias("hashes")
    items = with_frequency.groupBy("item").agg(hashes, count("*").alias("size"))
    size = col("size")

    def max_missing(shingle_count: Column) -> Column:
        return shingle_count - floor(shingle_count * threshold)

    partition_bound = F.pow(2, ceil(log2(size))).cast("long")
    sketch_size = least(size, max_missing(partition_bound) + MIN_SKETCH_HITS).cast(
        "int"
    )
    sketch_hash = explode(F.slice("hashes", 1, sketch_size)).alias("hash")
    return items.select(
        "item",
        "size",
        (sketch_size - max_missing(size)).alias("needed_hits"),
        sketch_hash,
    )


def _explode_shingles(
    texts: DataFrame, key_columns: list[str], shingle_words: int
) -> DataFrame:
    """Return one row per shingle, with the key columns, the ``shingle`` text and its ``hash``.

    Positions are exploded rather than mapped with a lambda so that hashing stays in whole-stage codegen.
    """
    words = regexp_extract_all(lower_case(col("text")), lit(WORD_PATTERN), 0)
    positions = when(
        F.size("words") > 0,
        sequence(lit(0), greatest(F.size("words") - shingle_words, lit(0))),
    )
    exploded = texts.select(*key_columns, words.alias("words")).withColumn(
        "at", explode(positions)
    )
    shingle = [get("words", col("at") + offset) for offset in range(shingle_words)]
    return exploded.select(
        *key_columns,
        concat_ws(" ", *shingle).alias("shingle"),
        xxhash64(*shingle).alias("hash"),
    )
