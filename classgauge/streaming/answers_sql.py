"""DuckDB SQL for the expected output of the response and prediction streams after all input is processed."""

from classgauge.plans.common_sql import OUTCOMES_CTE, SAVED_REPORT_CTE

STREAM_PREDICTIONS = f"""
WITH {OUTCOMES_CTE}
SELECT response_id, model, file_id, true_label,
       CASE WHEN is_scored THEN 'scored' WHEN error IS NULL THEN 'empty' ELSE 'failed' END AS status,
       predicted_label, confidence
FROM outcomes
"""

STREAM_CLASS_REPORT = f"""
WITH {SAVED_REPORT_CTE} SELECT run, label, support, predicted, correct, "precision", recall, f1 FROM report
"""

STREAM_HOURLY_ACCURACY = f"""
WITH {OUTCOMES_CTE}
SELECT model, to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(*) FILTER (NOT is_scored) AS failed, count(*) FILTER (predicted_label = true_label) AS correct,
       correct / nullif(calls - failed, 0) AS accuracy,
       count(*) FILTER (received_at > created_at + INTERVAL 1 HOUR) AS late
FROM outcomes GROUP BY 1, 2
"""

STREAM_MODEL_DISAGREEMENT = f"""
WITH {OUTCOMES_CTE}
SELECT a.response_id AS response_v1, b.response_id AS response_v2, file_id, b.true_label,
       a.predicted_label AS predicted_v1, b.predicted_label AS predicted_v2,
       CASE b.true_label WHEN a.predicted_label THEN 'v1' WHEN b.predicted_label THEN 'v2' ELSE 'neither' END AS winner
FROM scored a JOIN scored b USING (file_id)
WHERE a.model = 'v1' AND b.model = 'v2' AND a.predicted_label <> b.predicted_label
  AND abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 3600000000
"""
