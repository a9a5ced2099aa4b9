"""DuckDB SQL for the expected output of the image streams after all input is processed."""

from classgauge.plans.common_sql import EXPORTED_SCORES_CTE

STREAM_UPLOAD_PROGRESS = """
SELECT project, label, count(DISTINCT batch_id) AS batches, count(*) FILTER (status = 'OK') AS ok,
       count(*) FILTER (status = 'OKDuplicate') AS duplicates, count(*) - ok - duplicates AS failed,
       count(DISTINCT file_id) FILTER (accepted IS NOT TRUE) AS open_files, max(uploaded_at) AS last_upload_at
FROM (SELECT *, bool_or(status IN ('OK', 'OKDuplicate')) OVER (PARTITION BY project, label, file_id) AS accepted
      FROM (SELECT DISTINCT * FROM upload_results))
GROUP BY project, label
"""

STREAM_SCORE_FEATURES = f"""
WITH {EXPORTED_SCORES_CTE}
SELECT true_label, predicted_label, count(*) AS images, avg(confidence) AS mean_confidence
FROM exported_predictions WHERE model = 'compact-b' GROUP BY ALL
"""
