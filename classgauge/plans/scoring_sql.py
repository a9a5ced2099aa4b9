"""DuckDB reference queries for the expected output of the scoring jobs."""

from classgauge.plans.common_sql import EXPORTED_SCORES_CTE, IMAGES_CTE, OUTCOMES_CTE
from classgauge.plans.evaluation_sql import FIRST_MODEL_METRICS

PREDICT_TEST_SET = f"""
WITH {OUTCOMES_CTE}
SELECT s.response_id, model, file_id, true_label, predicted_label, confidence,
       coalesce(e.probability, 0) AS true_prob, predicted_label = true_label AS correct
FROM scored s LEFT JOIN entries e ON e.response_id = s.response_id AND e.tag = s.true_label
"""

SCORE_WITH_EXPORTED_MODELS = f"""
WITH {EXPORTED_SCORES_CTE}
SELECT *, NULL AS failure FROM exported_predictions
UNION ALL
SELECT unnest((SELECT list(DISTINCT model) FROM tags)), file_id, label, NULL, NULL, NULL,
       CASE WHEN features IS NULL THEN 'no_features' ELSE 'bad_features' END
FROM feature_rows WHERE usable IS NOT TRUE
"""

_DRY_RUN_CTES = f"""
{IMAGES_CTE},
answers AS (
    SELECT file_id, labels,
           [1 + ('0x' || substr(digest, 2 * (i % 32) + 1, 2))::INT FOR i IN range(len(labels))] AS weights
    FROM (SELECT *, (SELECT list(label ORDER BY label) FROM class_names) AS labels FROM chosen_images)
    WHERE regexp_matches(hex(content), '^(89504E47|FFD8|424D)')
),
outcomes AS (
    SELECT 'v1' AS model, file_id AS response_id, label AS true_label, weights IS NOT NULL AS is_scored,
           labels[list_position(weights, list_max(weights))] AS predicted_label,
           list_max(weights) / list_sum(weights) AS confidence
    FROM chosen_images LEFT JOIN answers USING (file_id)
)
"""

SCORE_WITH_USER_SCORER = f"""
WITH {_DRY_RUN_CTES}
SELECT response_id AS file_id, true_label, CASE WHEN is_scored THEN 'scored' ELSE 'failed' END AS status,
       predicted_label, confidence
FROM outcomes
"""

EVALUATE_USER_SCORER = f"""
WITH {_DRY_RUN_CTES},
scored AS (SELECT * FROM outcomes WHERE is_scored),
entries AS (
    SELECT file_id AS response_id, unnest(labels) AS tag, unnest(weights) / list_sum(weights) AS probability
    FROM answers
),
{FIRST_MODEL_METRICS}
"""

SCORING_FAILURES = f"""
WITH {OUTCOMES_CTE},
calls AS (
    SELECT *, count(*) OVER (PARTITION BY model) AS model_calls,
           bool_or(is_scored) OVER (PARTITION BY model, file_id) AS recovered
    FROM outcomes
)
SELECT model,
       CASE WHEN error IS NULL THEN 'empty_answer'
            ELSE coalesce(nullif(trim(split_part(error, ':', 1), ' '), ''), 'unknown') END AS reason,
       count(*) AS failures, count(*) / max(model_calls) AS share, count(DISTINCT file_id) AS files,
       count(DISTINCT file_id) FILTER (recovered) AS recovered_files,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM calls WHERE NOT is_scored GROUP BY ALL
"""

SCORING_COVERAGE = f"""
WITH {IMAGES_CTE}, {OUTCOMES_CTE},
grid AS (SELECT unnest((SELECT list(DISTINCT model) FROM outcomes)) AS model, label FROM class_names)
SELECT model, label, count(file_id) AS listed, count(*) FILTER (done) AS scored, count(*) FILTER (NOT done) AS failed,
       count(file_id) FILTER (done IS NULL) AS not_called,
       count(*) FILTER (done) / nullif(count(file_id), 0) AS coverage
FROM grid LEFT JOIN images USING (label)
LEFT JOIN (SELECT model, file_id, bool_or(is_scored) AS done FROM outcomes GROUP BY ALL) USING (model, file_id)
GROUP BY model, label
"""

RESUME_SCORING = f"""
WITH {IMAGES_CTE}, {OUTCOMES_CTE}
SELECT file_id, path, label, count(response_id) AS attempts, max(created_at) AS last_call_at,
       first(error ORDER BY created_at DESC, response_id DESC) AS last_error
FROM chosen_images LEFT JOIN (SELECT * FROM outcomes WHERE model = 'v2') USING (file_id)
GROUP BY file_id, path, label HAVING bool_or(is_scored) IS NOT TRUE
"""
