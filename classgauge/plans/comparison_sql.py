"""DuckDB reference queries for the expected output of the comparison jobs."""

from classgauge.plans.common_sql import (
    MODEL_REPORT_CTE,
    OUTCOMES_CTE,
    RANK_SUM_AUC_CTE,
    SAVED_REPORT_CTE,
    SUMMARIES_CTE,
    class_report,
    display_name,
)

COMPARE_WITH_SAVED_SUMMARY = f"""
WITH {OUTCOMES_CTE}, {MODEL_REPORT_CTE}, {SUMMARIES_CTE},
baseline AS (
    SELECT * FROM summary_classes WHERE summary_id =
        (SELECT summary_id FROM summaries WHERE run = 'baseline' ORDER BY written_at DESC, summary_id DESC LIMIT 1)
)
SELECT label, {display_name("r.label")} AS display_name, r."precision" AS precision_v2, r.recall AS recall_v2,
       r.f1 AS f1_v2, b.f1 AS f1_v1, r.f1 - b.f1 AS f1_delta, (SELECT max(accuracy) FROM baseline) AS accuracy_v1,
       r.accuracy AS accuracy_v2, r.accuracy - (SELECT max(accuracy) FROM baseline) AS accuracy_delta
FROM report r LEFT JOIN baseline b USING (label) WHERE r.run = 'v2'
"""

COMPARE_RUNS = f"""
WITH {SAVED_REPORT_CTE}, quick AS (SELECT * FROM report WHERE run = 'quick')
SELECT label, r.class_no, {display_name("r.label")} AS display_name, q.f1 AS f1_v1, r.f1 AS f1_v2,
       r.f1 - q.f1 AS f1_delta, (SELECT max(accuracy) FROM quick) AS accuracy_v1, r.accuracy AS accuracy_v2,
       r.accuracy - (SELECT max(accuracy) FROM quick) AS accuracy_delta
FROM report r LEFT JOIN quick q USING (label) WHERE r.run = 'advanced'
"""

MOST_IMPROVED_CLASS = f"""
WITH {SAVED_REPORT_CTE}
SELECT *, count(*) FILTER (f1_delta > 0) OVER runs AS improved, count(*) FILTER (f1_delta < 0) OVER runs AS worsened
FROM (SELECT a.run AS from_run, b.run AS to_run, label, a.f1 AS f1_from, b.f1 AS f1_to, b.f1 - a.f1 AS f1_delta
      FROM report a JOIN report b USING (label) WHERE a.run <> b.run)
WINDOW runs AS (PARTITION BY from_run, to_run)
QUALIFY row_number() OVER (runs ORDER BY f1_delta DESC, label) = 1
"""

CONFUSION_SHIFT = """
WITH counts AS (
    SELECT true_label, predicted_label, count(*) FILTER (run = 'quick') AS errors_v1,
           count(*) FILTER (run = 'advanced') AS errors_v2
    FROM saved_predictions GROUP BY ALL
),
totals AS (SELECT true_label, sum(errors_v1) AS total_v1, sum(errors_v2) AS total_v2 FROM counts GROUP BY ALL)
SELECT counts.*, errors_v1 / nullif(total_v1, 0) AS rate_v1, errors_v2 / nullif(total_v2, 0) AS rate_v2,
       errors_v2 - errors_v1 AS errors_delta,
       CASE WHEN errors_v1 = 0 THEN 'new' WHEN errors_v2 = 0 THEN 'gone' ELSE 'kept' END AS trend
FROM counts JOIN totals USING (true_label) WHERE predicted_label <> true_label AND errors_v1 + errors_v2 > 0
"""

SUMMARY_HISTORY = f"""
WITH {SUMMARIES_CTE},
steps AS (
    SELECT summary_id, run, accuracy, lag(summary_id) OVER history AS previous_id,
           accuracy - lag(accuracy) OVER history AS accuracy_delta
    FROM summaries WINDOW history AS (PARTITION BY run ORDER BY written_at, summary_id)
),
changes AS (
    SELECT s.summary_id, count(old.f1) AS shared_classes, count(*) FILTER (new.f1 > old.f1) AS improved,
           count(*) FILTER (new.f1 < old.f1) AS worsened,
           first(old.label ORDER BY new.f1 - old.f1 DESC NULLS LAST, old.label) AS best_label
    FROM steps s
    LEFT JOIN summary_classes new ON new.summary_id = s.summary_id AND isfinite(new.f1)
    LEFT JOIN summary_classes old ON old.summary_id = s.previous_id AND old.label = new.label AND isfinite(old.f1)
    WHERE s.previous_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM steps LEFT JOIN changes USING (summary_id)
"""

COMPARE_MODELS_AUC = f"""
WITH {OUTCOMES_CTE},
shared AS (
    SELECT unnest(['v1', 'v2']) AS model, unnest([a.response_id, b.response_id]) AS response_id, b.true_label
    FROM latest a JOIN latest b USING (file_id) WHERE a.model = 'v1' AND b.model = 'v2'
),
class_scores AS (
    SELECT model, label, true_label = label AS positive, coalesce(e.probability, 0) AS probability
    FROM shared s JOIN (SELECT DISTINCT model, true_label AS label FROM shared) USING (model)
    LEFT JOIN entries e ON e.response_id = s.response_id AND e.tag = label
),
{RANK_SUM_AUC_CTE}
SELECT label, a.positives, a.negatives, a.auc AS auc_v1, b.auc AS auc_v2, b.auc - a.auc AS auc_delta
FROM aucs a JOIN aucs b USING (label) WHERE a.model = 'v1' AND b.model = 'v2'
"""

PREDICTION_CHANGES = f"""
WITH {OUTCOMES_CTE}, judged AS (SELECT *, predicted_label = true_label AS hit FROM latest)
SELECT coalesce(b.true_label, a.true_label) AS label, count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS repaired, count(*) FILTER (a.hit AND NOT b.hit) AS broken,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       count(*) - count(b.hit) AS only_v1, count(*) - count(a.hit) AS only_v2
FROM (SELECT * FROM judged WHERE model = 'v1') a FULL JOIN (SELECT * FROM judged WHERE model = 'v2') b USING (file_id)
GROUP BY 1
"""

MODEL_LEADERBOARD = f"""
WITH {OUTCOMES_CTE},
shared AS (
    SELECT model AS run, * FROM latest
    QUALIFY count(*) OVER (PARTITION BY file_id) = (SELECT count(DISTINCT model) FROM latest)
),
{class_report("shared")}
SELECT run AS model, (SELECT count(*) FROM latest WHERE latest.model = report.run) AS scored_files,
       sum(support)::BIGINT AS shared_files, accuracy, avg(f1) AS macro_f1,
       (row_number() OVER (ORDER BY accuracy DESC, run))::INT AS rank
FROM report GROUP BY run, accuracy
"""
