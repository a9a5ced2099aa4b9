"""DuckDB reference queries for the expected output of the file import and export jobs."""

from classgauge.plans.common_sql import (
    CSV_RECORDS_CTE,
    OUTCOMES_CTE,
    SAVED_REPORT_CTE,
    SUMMARIES_CTE,
)

READ_PREDICTION_CSV = rf"""
WITH {CSV_RECORDS_CTE},
numbers AS (
    SELECT *, numbers[list_position(header, 'confidence')] AS confidence,
           [numbers[i] FOR i IN range(1, len(header) + 1) IF starts_with(header[i], 'prob_')] AS probs
    FROM (SELECT *, [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           AND try_cast(field AS DOUBLE) BETWEEN 0 AND 1 THEN try_cast(field AS DOUBLE) END
                     FOR field IN fields] AS numbers
          FROM csv_records)
),
judged AS (
    SELECT *, CASE WHEN NOT shaped THEN 'bad_shape'
                   WHEN coalesce(true_label, '') = '' OR coalesce(predicted_label, '') = '' THEN 'bad_label'
                   WHEN confidence IS NULL OR list_count(probs) < len(probs) THEN 'bad_number' ELSE 'ok' END AS status
    FROM numbers
)
SELECT csv_id, record_no, run, status, fields[list_position(header, 'image')] AS image, true_label, predicted_label,
       confidence, len(probs)::INT AS classes,
       coalesce(numbers[list_position(header, 'prob_' || true_label)], 0) AS true_prob,
       coalesce(list_sum(probs), 0) AS prob_sum
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT csv_id, record_no, run, status FROM judged WHERE status <> 'ok'
"""

EXPORT_PREDICTION_CSV = f"""
WITH {OUTCOMES_CTE}
SELECT model, coalesce(string_split(path, '/')[-1], file_id::VARCHAR) AS image, true_label, predicted_label, confidence,
       list(coalesce(e.probability, 0) ORDER BY label) AS probs
FROM scored s JOIN (SELECT DISTINCT model, true_label AS label FROM outcomes) USING (model)
LEFT JOIN image_files USING (file_id)
LEFT JOIN entries e ON e.response_id = s.response_id AND e.tag = label
GROUP BY s.response_id, model, image, true_label, predicted_label, confidence
"""

READ_EVAL_SUMMARIES = f"WITH {SUMMARIES_CTE} SELECT * FROM summary_classes"

WRITE_EVAL_SUMMARIES = f'WITH {SAVED_REPORT_CTE} SELECT run, label, "precision", recall, f1, accuracy FROM report'
