"""DuckDB reference SQL for the text queries with exact results, run against views named after the tables."""

from fitloom.functions.sql import clean_text, tokens


def term_occurrences_sql(table: str) -> str:
    """Build a query with one row per term occurrence: the table's columns, ``term`` and its position (``place``)."""
    return f"""
        SELECT * EXCLUDE (tweet, words) FROM (
            SELECT *, unnest(words) AS term, generate_subscripts(words, 1) AS place
            FROM (SELECT *, {tokens("tweet")} AS words FROM {table}))
        WHERE term NOT IN (SELECT word FROM stop_words)"""


FEED_TERMS_CTE = f"posts AS (SELECT DISTINCT * FROM tweet_feed), post_terms AS ({term_occurrences_sql('posts')})"

VOCABULARY_CTE = f"""tweet_terms AS ({term_occurrences_sql("tweets")}),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
           count(*) AS occurrences, count(DISTINCT tweet_id) AS tweet_count
    FROM tweet_terms GROUP BY term HAVING tweet_count >= 2 QUALIFY term_index < 5000)"""

LABEL_COUNTS = """
SELECT label, count(*) AS label_count, count(*) / (SELECT count(*) FROM tweets) AS share FROM tweets GROUP BY label
"""

CLEAN_TEXT = f"SELECT tweet_id, {clean_text('tweet')} AS clean_text FROM tweets"

TOKENS = f"""
SELECT tweet_id, {tokens("tweet")} AS tokens, coalesce(kept, []) AS terms
FROM tweets LEFT JOIN (
    SELECT tweet_id, list(term ORDER BY place) AS kept FROM ({term_occurrences_sql("tweets")}) GROUP BY tweet_id)
USING (tweet_id)
"""

VOCABULARY = f"WITH {VOCABULARY_CTE} SELECT * FROM vocabulary"

COUNT_VECTORS = f"""
WITH {VOCABULARY_CTE}
SELECT tweet_id, term, term_index, count(*) AS n FROM tweet_terms JOIN vocabulary USING (term) GROUP BY ALL
"""

TERMS_BY_LABEL = f"""
WITH labelled AS (SELECT * FROM tweets WHERE label IN (0, 1)),
held AS (
    SELECT term, count(DISTINCT tweet_id) FILTER (label = 0) AS tweets_0,
           count(DISTINCT tweet_id) FILTER (label = 1) AS tweets_1
    FROM ({term_occurrences_sql("labelled")}) GROUP BY term HAVING count(DISTINCT tweet_id) >= 2),
shares AS (
    SELECT *, tweets_1 / (SELECT count(*) FROM labelled) AS of_both, (SELECT avg(label) FROM labelled) AS of_label,
           (tweets_0 + tweets_1) / (SELECT count(*) FROM labelled) AS of_term
    FROM held)
SELECT term, tweets_0, tweets_1,
       (of_both - of_term * of_label)
           / nullif(sqrt(of_term * (1 - of_term) * of_label * (1 - of_label)), 0) AS correlation
FROM shares
"""

FEED_TFIDF = f"""
WITH {VOCABULARY_CTE}, {FEED_TERMS_CTE}
SELECT tweet_id, term, count(*) AS n, count(*) * ln(((SELECT count(*) FROM tweets) + 1) / (tweet_count + 1)) AS weight
FROM post_terms JOIN vocabulary USING (term) GROUP BY tweet_id, term, tweet_count
"""

AUTHOR_TOP_TERMS = f"""
WITH {FEED_TERMS_CTE},
usage AS (
    SELECT author_id, term, count(*) AS n, count(*) OVER (PARTITION BY term) AS users
    FROM post_terms WHERE author_id IS NOT NULL GROUP BY author_id, term),
weighted AS (
    SELECT *, n * ln(((SELECT count(DISTINCT author_id) FROM posts) + 1) / (users + 1)) AS weight
    FROM usage WHERE users >= 2)
SELECT author_id, (row_number() OVER (PARTITION BY author_id ORDER BY weight DESC, term))::INT AS term_rank,
       term, n, weight
FROM weighted QUALIFY term_rank <= 5
"""

FEED_VOCABULARY = f"""
WITH {FEED_TERMS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS term_rank, term, count(*) AS estimate
FROM post_terms GROUP BY term QUALIFY term_rank <= 5000
"""
