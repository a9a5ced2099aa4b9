"""DuckDB reference queries for the expected output of the evaluation jobs."""

from classgauge.plans.common_sql import (
    CURVES_CTE,
    MODEL_REPORT_CTE,
    OUTCOMES_CTE,
    RANK_SUM_AUC_CTE,
    SAVED_REPORT_CTE,
    display_name,
)

# Must be preceded by the ``outcomes``, ``scored`` and ``entries`` CTEs.
FIRST_MODEL_METRICS = f"""
{MODEL_REPORT_CTE}, {CURVES_CTE}, {RANK_SUM_AUC_CTE}
SELECT *, avg(auc) OVER () AS macro_auc
FROM (SELECT label, {display_name("c.label")} AS display_name, listed, support, "precision", recall, f1,
             coalesce(aucs.auc, 'NaN'::DOUBLE) AS auc, accuracy
      FROM class_sizes c JOIN report USING (label) LEFT JOIN aucs USING (model, label)
      WHERE model = 'v1' AND run = 'v1')
"""

EVALUATE_MODEL = f"WITH {OUTCOMES_CTE}, {FIRST_MODEL_METRICS}"

CONFUSION_MATRIX = f"""
WITH {SAVED_REPORT_CTE},
cells AS (SELECT run, true_label, predicted_label, count(*) AS n FROM saved_predictions GROUP BY ALL)
SELECT t.run, t.label AS true_label, p.label AS predicted_label, t.class_no AS row_no, p.class_no AS column_no,
       {display_name("t.label")} AS true_name, {display_name("p.label")} AS predicted_name, coalesce(c.n, 0) AS n
FROM report t JOIN report p ON p.run = t.run
LEFT JOIN cells c ON c.run = t.run AND c.true_label = t.label AND c.predicted_label = p.label
"""

CLASSIFICATION_REPORT = f"""
WITH {SAVED_REPORT_CTE}
SELECT run, 'class' AS row_kind, label, "precision", recall, f1, support FROM report
UNION ALL
SELECT run, 'average', 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM report GROUP BY run
UNION ALL
SELECT run, 'average', 'weighted avg', sum("precision" * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM report GROUP BY run
UNION ALL
SELECT run, 'average', CASE WHEN sum(predicted) = sum(support) THEN 'accuracy' ELSE 'micro avg' END,
       coalesce(sum(correct) / nullif(sum(predicted), 0), 0), sum(correct) / sum(support),
       2 * sum(correct) / sum(predicted + support), sum(support)::BIGINT
FROM report GROUP BY run
"""

RUN_ACCURACY = """
WITH runs AS (
    SELECT p.run, count(*) AS predictions, count(*) FILTER (predicted_label = true_label) AS correct,
           predictions - correct AS errors, correct / predictions AS accuracy, errors / predictions AS error_rate,
           count(*) - count(predicted_label) AS unanswered, count(predicted_label) - count(c.label) AS outside
    FROM saved_predictions p
    LEFT JOIN (SELECT DISTINCT run, true_label AS label FROM saved_predictions) c
           ON c.run = p.run AND c.label = p.predicted_label
    GROUP BY p.run
)
SELECT *, accuracy - (SELECT accuracy FROM runs WHERE run = 'quick') AS accuracy_delta FROM runs
"""

METRIC_BARS = f"""
WITH {SAVED_REPORT_CTE}
SELECT *, CASE WHEN height > 0 THEN printf('%.2f', height) END AS caption
FROM (SELECT run, label, unnest(['precision', 'recall', 'f1']) AS series, class_no,
             {display_name("report.label")} AS display_name, unnest(["precision", recall, f1]) AS height
      FROM report)
"""

TOP_K_ACCURACY = f"""
WITH {OUTCOMES_CTE}
SELECT model, true_label, count(*) AS support, count(*) FILTER (rank <= 1) / count(*) AS top1,
       count(*) FILTER (rank <= 3) / count(*) AS top3, count(*) FILTER (rank <= 5) / count(*) AS top5,
       count(*) - count(rank) AS absent
FROM scored s LEFT JOIN ranked_entries e ON e.response_id = s.response_id AND e.tag = s.true_label
GROUP BY model, true_label
"""
