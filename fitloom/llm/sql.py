"""DuckDB SQL reference implementations of three of the queries. Input tables must have unique ids."""

EXACT_DUPLICATE_GROUPS = """
WITH normalised AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM worded WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
"""

SUBSTRING_DEDUP = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), phrases AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), compared AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS seen_before FROM phrases
), judged AS (
    SELECT *, bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM compared
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
