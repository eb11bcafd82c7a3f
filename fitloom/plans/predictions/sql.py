"""DuckDB reference SQL for the evaluation queries with exact results, run against views named after the tables."""

CONFUSION_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (label = {label} AND prediction = {prediction}) AS label{label}_pred{prediction}"
    for label in (0, 1)
    for prediction in (0, 1)
)

_VALID_PREDICTIONS_CTE = "judged AS (SELECT DISTINCT * FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1))"

_CURVE_CTE = """scored AS (SELECT DISTINCT * FROM prediction_log WHERE label IN (0, 1) AND isfinite(score)),
curve AS (
    SELECT DISTINCT run_name, model_name, score AS threshold,
           count(*) FILTER (label = 1) OVER falling AS true_positives,
           count(*) FILTER (label = 0) OVER falling AS false_positives,
           count(*) FILTER (label = 1) OVER model AS positives,
           count(*) FILTER (label = 0) OVER model AS negatives
    FROM scored
    WINDOW model AS (PARTITION BY run_name, model_name),
           falling AS (PARTITION BY run_name, model_name ORDER BY score DESC))"""

CONFUSION_AND_ACCURACY = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT run_name, model_name, count(*) AS total, {CONFUSION_COUNT_EXPRS},
       count(*) FILTER (label = prediction) AS correct, count(*) FILTER (label <> prediction) AS wrong,
       avg((label = prediction)::INT) AS accuracy
FROM judged GROUP BY run_name, model_name
"""

HARD_PREDICTION_AREAS = f"""
WITH {_VALID_PREDICTIONS_CTE},
rates AS (
    SELECT run_name, model_name, avg(prediction) FILTER (label = 1) AS r, avg(1 - prediction) FILTER (label = 0) AS s,
           avg(label) FILTER (prediction = 1) AS p, avg(label) AS b
    FROM judged GROUP BY run_name, model_name)
SELECT run_name, model_name, (r + s) / 2 AS roc_area,
       CASE WHEN b = 0 THEN NULL WHEN p IS NULL THEN b ELSE r * p + (1 - r) * (p + b) / 2 END AS pr_area
FROM rates
"""

F1_BY_LABEL = f"""
WITH {_VALID_PREDICTIONS_CTE},
truths AS (
    SELECT run_name, model_name, label, count(*) AS support, count(*) FILTER (label = prediction) AS hits
    FROM judged GROUP BY ALL),
claims AS (SELECT run_name, model_name, prediction AS label, count(*) AS claimed FROM judged GROUP BY ALL)
SELECT run_name, model_name, label, support, coalesce(claimed, 0) AS predicted,
       coalesce(hits / claimed, 0) AS label_precision, hits / support AS label_recall,
       2 * hits / (support + predicted) AS f1
FROM truths LEFT JOIN claims USING (run_name, model_name, label)
"""

BETTER_MODEL = f"""
WITH {_VALID_PREDICTIONS_CTE},
areas AS (
    SELECT run_name, model_name,
           sum(label * prediction) * sum(1 - label) + sum((1 - label) * (1 - prediction)) * sum(label) AS above,
           nullif(2 * sum(label) * sum(1 - label), 0) AS below
    FROM judged GROUP BY run_name, model_name)
SELECT run_name, tfidf.above / tfidf.below AS tfidf_area, counts.above / counts.below AS counts_area,
       CASE tfidf.above * counts.below > counts.above * tfidf.below
           WHEN true THEN 'tfidf' WHEN false THEN 'counts' END AS better_model
FROM areas AS tfidf JOIN areas AS counts USING (run_name)
WHERE tfidf.model_name = 'tfidf' AND counts.model_name = 'counts'
"""

THRESHOLD_CURVE = f"""
WITH {_CURVE_CTE}
SELECT run_name, model_name, threshold, true_positives, false_positives,
       true_positives / nullif(positives, 0) AS true_positive_rate,
       false_positives / nullif(negatives, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS positive_precision
FROM curve
"""

CURVE_AREAS = f"""
WITH {_CURVE_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY run_name, model_name, score) - 1) / 2 AS middle_rank
    FROM scored),
roc AS (
    SELECT run_name, model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
           (sum(label * middle_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_area
    FROM ranked GROUP BY run_name, model_name),
strips AS (
    SELECT run_name, model_name, (x - lag(x, 1, 0) OVER falling) * (y + lag(y, 1, y) OVER falling) / 2 AS area
    FROM (
        SELECT *, true_positives / nullif(positives, 0) AS x, true_positives / (true_positives + false_positives) AS y
        FROM curve)
    WINDOW falling AS (PARTITION BY run_name, model_name ORDER BY threshold DESC))
SELECT * FROM roc JOIN (SELECT run_name, model_name, sum(area) AS pr_area FROM strips GROUP BY ALL)
USING (run_name, model_name)
"""

BEST_F1_THRESHOLD = f"""
WITH {_CURVE_CTE}
SELECT run_name, model_name, threshold,
       2 * true_positives / (2 * true_positives + false_positives + false_negatives) AS f1,
       true_positives, false_positives, false_negatives
FROM (SELECT *, positives - true_positives AS false_negatives FROM curve WHERE positives > 0)
QUALIFY row_number() OVER (PARTITION BY run_name, model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

GAINS_BY_DECILE = f"""
WITH {_CURVE_CTE},
queue AS (
    SELECT run_name, model_name, label, avg(label) OVER (PARTITION BY run_name, model_name, score) AS chance,
           row_number() OVER (PARTITION BY run_name, model_name ORDER BY score DESC) - 1 AS ahead,
           count(*) OVER (PARTITION BY run_name, model_name) AS cases
    FROM scored)
SELECT run_name, model_name, decile,
       sum(chance * least(greatest(cases * decile / 10 - ahead, 0), 1)) / nullif(sum(label), 0) AS caught_share,
       caught_share * 10 / decile AS lift
FROM (SELECT *, unnest(range(1, 11))::INT AS decile FROM queue) GROUP BY run_name, model_name, decile
"""

CALIBRATION = f"""
WITH {_CURVE_CTE}
SELECT run_name, model_name, least(greatest(floor(score * 10), 0), 9)::INT AS band, count(*) AS cases,
       avg(score) AS mean_score, avg(label) AS positive_share
FROM scored GROUP BY ALL
"""
