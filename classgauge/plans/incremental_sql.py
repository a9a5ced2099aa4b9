"""DuckDB reference queries for the final state of the incremental tables, computed over the full input."""

from classgauge.plans.common_sql import IMAGES_CTE, OUTCOMES_CTE

UPSERT_LATEST_PREDICTIONS = f"""
WITH {OUTCOMES_CTE}
SELECT model, file_id, response_id, created_at, true_label, predicted_label, confidence FROM latest
"""

INCREMENTAL_CONFUSION_COUNTS = """
SELECT run, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, true_label, predicted_label, count(*) AS n
FROM saved_predictions GROUP BY ALL
"""

INCREMENTAL_IMAGE_STORE = f"""
WITH {IMAGES_CTE}
SELECT digest AS sha256, octet_length(content) AS size_bytes, first(file_id ORDER BY modified_at, file_id) AS file_id,
       first(label ORDER BY modified_at, file_id) AS label, count(*) - 1 AS duplicates,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM chosen_images WHERE digest IS NOT NULL GROUP BY 1, 2
"""
