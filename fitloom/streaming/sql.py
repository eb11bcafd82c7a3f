"""DuckDB reference queries over the full tables, giving the final output of the streaming jobs with exact results."""

from fitloom.functions.sql import parse_decimal
from fitloom.plans.churn.sql import CURRENT_STATES_CTE
from fitloom.plans.predictions.sql import CONFUSION_COUNT_EXPRS
from fitloom.plans.tweets.sql import FEED_TERMS_CTE, VOCABULARY_CTE

DAILY_CONFUSION = f"""
SELECT run_name, model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_day, {CONFUSION_COUNT_EXPRS},
       count(*) FILTER (NOT judged) AS unjudged, avg((label = prediction)::INT) FILTER (judged) AS accuracy
FROM (SELECT DISTINCT *, coalesce(label IN (0, 1) AND prediction IN (0, 1), false) AS judged FROM prediction_log)
GROUP BY ALL
"""

TERM_FREQUENCIES = f"""
WITH {FEED_TERMS_CTE}
SELECT term, count(*) AS occurrences, count(DISTINCT tweet_id) AS post_count,
       ln(((SELECT count(*) FROM posts) + 1) / (count(DISTINCT tweet_id) + 1)) AS idf
FROM post_terms GROUP BY term HAVING post_count >= 2
"""

VOCABULARY_COVERAGE = f"""
WITH {VOCABULARY_CTE}, {FEED_TERMS_CTE},
measured AS (
    SELECT posts.posted_at, count(term) AS used, count(term_index) AS known
    FROM posts LEFT JOIN post_terms USING (tweet_id) LEFT JOIN vocabulary USING (term)
    GROUP BY tweet_id, posts.posted_at)
SELECT date_trunc('hour', make_timestamp(epoch_us(posted_at))) AS hour_start, count(*) AS posts,
       sum(used)::BIGINT AS all_terms, sum(known)::BIGINT AS known_terms,
       count(*) FILTER (known = 0) AS uncovered_posts, sum(known) / nullif(sum(used), 0) AS coverage
FROM measured GROUP BY 1
"""

CONTRACT_CROSSTAB = f"""
WITH {CURRENT_STATES_CTE}
SELECT coalesce(contract, 'null') AS contract, coalesce(churn, 'null') AS churn, count(*) AS customers
FROM current_states WHERE {parse_decimal("total_charges")} IS NOT NULL GROUP BY ALL
"""
