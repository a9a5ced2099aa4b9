"""DuckDB reference queries for the expected output of the error analysis jobs."""

from classgauge.plans.common_sql import CSV_RECORDS_CTE, SAVED_REPORT_CTE, display_name
from classgauge.plans.upload_sql import DUPLICATES_CTE

_PAIR_NAME_COLUMNS = f"{display_name('p.true_label')} AS true_name, {display_name('p.predicted_label')} AS predicted_name"
_CONFUSIONS_CTE = """
confusions AS (
    SELECT run, true_label, predicted_label, count(*) AS errors
    FROM saved_predictions WHERE predicted_label <> true_label GROUP BY ALL
)
"""

ANALYZE_SAVED_ERRORS = f"""
WITH {CSV_RECORDS_CTE},
counted AS (
    SELECT *, true_label <> predicted_label AS wrong, count(*) OVER (PARTITION BY run, true_label) AS class_total
    FROM csv_records WHERE shaped AND true_label <> '' AND predicted_label <> ''
),
sections AS (
    SELECT run, 'pair' AS section, true_label, predicted_label, count(*) AS errors, class_total AS total
    FROM counted WHERE wrong GROUP BY ALL
    UNION ALL SELECT run, 'class', true_label, NULL, count(*), class_total FROM counted WHERE wrong GROUP BY ALL
    UNION ALL SELECT run, 'overall', NULL, NULL, count(*) FILTER (wrong), count(*) FROM counted GROUP BY run
)
SELECT run, section,
       (row_number() OVER (PARTITION BY run, section ORDER BY errors DESC, true_label, predicted_label))::INT AS rank,
       true_label, predicted_label, errors, total, errors / total AS error_rate
FROM sections QUALIFY section <> 'pair' OR rank <= 10
"""

MISCLASSIFIED_IMAGES = f"""
SELECT run, file_id, path, true_label, predicted_label, {_PAIR_NAME_COLUMNS}, confidence
FROM saved_predictions p LEFT JOIN image_files USING (file_id)
WHERE predicted_label IS DISTINCT FROM true_label
"""

TOP_CONFUSIONS = f"""
WITH {_CONFUSIONS_CTE}
SELECT run, (row_number() OVER (PARTITION BY run ORDER BY errors DESC, true_label, predicted_label))::INT AS rank,
       true_label, predicted_label, {_PAIR_NAME_COLUMNS}, errors
FROM confusions p QUALIFY rank <= 10
"""

CLASS_ERROR_RATES = f"""
SELECT run, true_label, {display_name("c.true_label")} AS display_name, errors, total, errors / total AS error_rate,
       (row_number() OVER (PARTITION BY run ORDER BY errors DESC, true_label))::INT AS rank
FROM (SELECT run, true_label, count(*) FILTER (predicted_label IS DISTINCT FROM true_label) AS errors, count(*) AS total
      FROM saved_predictions GROUP BY ALL) c
WHERE errors > 0
"""

WORST_CLASSES = f"""
WITH {SAVED_REPORT_CTE}, {_CONFUSIONS_CTE},
commonest AS (
    SELECT *, true_label AS label FROM confusions
    QUALIFY row_number() OVER (PARTITION BY run, true_label ORDER BY errors DESC, predicted_label) = 1
)
SELECT run, (row_number() OVER (PARTITION BY run ORDER BY f1, label))::INT AS rank, label,
       {display_name("report.label")} AS display_name, f1, support, predicted_label AS taken_for,
       coalesce(errors, 0) AS taken_for_rows
FROM report LEFT JOIN commonest USING (run, label) QUALIFY rank <= 10
"""

CONFIDENT_ERRORS = """
WITH per_image AS (
    SELECT * FROM saved_predictions WHERE predicted_label <> true_label AND confidence BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY run, true_label, file_id ORDER BY confidence DESC, predicted_label) = 1
)
SELECT run, true_label,
       (row_number() OVER (PARTITION BY run, true_label ORDER BY confidence DESC, file_id))::INT AS rank,
       file_id, path, predicted_label, confidence
FROM per_image LEFT JOIN image_files USING (file_id) QUALIFY rank <= 5
"""

ACCURACY_BY_CONFIDENCE = """
SELECT run, band, predictions, mean_confidence, correct / predictions AS accuracy,
       sum(predictions) OVER upwards / sum(predictions) OVER (PARTITION BY run) AS coverage_from,
       sum(correct) OVER upwards / sum(predictions) OVER upwards AS accuracy_from
FROM (SELECT run, least(floor(10 * confidence), 9)::INT AS band, count(*) AS predictions,
             avg(confidence) AS mean_confidence, count(*) FILTER (predicted_label = true_label) AS correct
      FROM saved_predictions WHERE confidence BETWEEN 0 AND 1 GROUP BY ALL)
WINDOW upwards AS (PARTITION BY run ORDER BY band DESC)
"""

ACCURACY_BY_FILE_TYPE = r"""
SELECT run,
       CASE WHEN path IS NULL THEN 'gone'
            ELSE coalesce(nullif(lower(regexp_extract(path, '(?i)\.(jpg|jpeg|png|bmp)$', 1)), ''), 'other') END
           AS file_type,
       count(*) AS predictions, count(DISTINCT file_id) AS files,
       count(*) FILTER (predicted_label IS DISTINCT FROM true_label) AS errors,
       count(*) FILTER (predicted_label = true_label) / count(*) AS accuracy
FROM saved_predictions LEFT JOIN image_files USING (file_id) GROUP BY ALL
"""

ACCURACY_WITHOUT_DUPLICATES = f"""
WITH {DUPLICATES_CTE}
SELECT run, count(*) AS predictions, avg(hit) AS accuracy, count(*) FILTER (NOT is_copy) AS kept,
       avg(hit) FILTER (NOT is_copy) AS kept_accuracy, avg(hit) FILTER (is_copy) AS duplicate_accuracy
FROM (SELECT run, (predicted_label IS NOT DISTINCT FROM true_label)::INT AS hit,
             file_id IN (SELECT file_id FROM copies WHERE file_id <> original_id) AS is_copy
      FROM saved_predictions)
GROUP BY run
"""

CONFUSION_GROUPS = f"""
WITH RECURSIVE {_CONFUSIONS_CTE},
classes AS (SELECT run, true_label AS label, count(*) AS support FROM saved_predictions GROUP BY ALL),
links AS (
    SELECT c.run, unnest([true_label, predicted_label]) AS start, unnest([predicted_label, true_label]) AS finish
    FROM confusions c
    JOIN classes t ON t.run = c.run AND t.label = c.true_label
    JOIN classes p ON p.run = c.run AND p.label = c.predicted_label
    WHERE 20 * errors >= t.support
),
reach(run, label, reached) AS (
    SELECT run, label, label FROM classes
    UNION SELECT r.run, r.label, l.finish FROM reach r JOIN links l ON l.run = r.run AND l.start = r.reached
),
members AS (SELECT run, label, min(reached) AS group_label, count(*) AS group_size FROM reach GROUP BY ALL),
inside AS (
    SELECT c.run, t.group_label, sum(errors)::BIGINT AS errors
    FROM confusions c
    JOIN members t ON t.run = c.run AND t.label = c.true_label
    JOIN members p ON p.run = c.run AND p.label = c.predicted_label AND p.group_label = t.group_label
    GROUP BY ALL
)
SELECT members.*, coalesce(errors, 0) AS inner_errors FROM members LEFT JOIN inside USING (run, group_label)
"""
