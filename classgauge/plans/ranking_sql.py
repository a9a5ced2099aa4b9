"""DuckDB reference queries for the expected output of the exact curve jobs."""

from classgauge.plans.common_sql import (
    CURVES_CTE,
    OUTCOMES_CTE,
    RANK_SUM_AUC_CTE,
    display_name,
)

ROC_CURVES = f"""
WITH {OUTCOMES_CTE}, {CURVES_CTE}
SELECT model, label, point_no, threshold, tp, fp, coalesce(tp / nullif(positives, 0), 'NaN'::DOUBLE) AS tpr,
       coalesce(fp / nullif(negatives, 0), 'NaN'::DOUBLE) AS fpr
FROM (SELECT * FROM points UNION ALL BY NAME SELECT *, 0 AS point_no, 0 AS tp, 0 AS fp FROM class_sizes)
"""

ROC_CHART_LINES = f"""
WITH {OUTCOMES_CTE}, {CURVES_CTE}, {RANK_SUM_AUC_CTE},
kept AS (
    SELECT model, label, point_no, fp / negatives AS fpr, tp / positives AS tpr
    FROM points WHERE model = 'v1' AND positives > 0 AND negatives > 0
    WINDOW along AS (PARTITION BY label ORDER BY point_no)
    QUALIFY point_no = 1 OR [new_tp, new_fp] IS DISTINCT FROM lead([new_tp, new_fp]) OVER along
)
SELECT 'class' AS row_kind, label, row_number() OVER (PARTITION BY label ORDER BY p.point_no) - 1 AS point_no,
       fpr, tpr, {display_name("p.label")} AS display_name, auc
FROM (SELECT * FROM kept UNION ALL SELECT DISTINCT model, label, 0, 0, 0 FROM kept) p JOIN aucs USING (model, label)
UNION ALL
SELECT 'baseline', 'random', range, range, range, 'random', 0.5 FROM range(2)
"""

CLASS_AUC = f"""
WITH {OUTCOMES_CTE}, {CURVES_CTE}, {RANK_SUM_AUC_CTE}
SELECT *, avg(auc) OVER (PARTITION BY model) AS macro_auc
FROM (SELECT model, label, c.positives, c.negatives, coalesce(aucs.auc, 'NaN'::DOUBLE) AS auc
      FROM class_sizes c LEFT JOIN aucs USING (model, label))
"""

AVERAGE_PRECISION = f"""
WITH {OUTCOMES_CTE}, {CURVES_CTE}
SELECT *, avg(average_precision) OVER (PARTITION BY model) AS mean_average_precision
FROM (SELECT model, label, c.positives,
             coalesce(sum(tp / (tp + fp) * new_tp / nullif(c.positives, 0)), 0) AS average_precision
      FROM class_sizes c LEFT JOIN points USING (model, label) GROUP BY ALL)
"""

BEST_F1_THRESHOLDS = f"""
WITH {OUTCOMES_CTE}, {CURVES_CTE}
SELECT model, label, threshold, tp, fp, positives - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM points WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY model, label ORDER BY f1 DESC, threshold DESC) = 1
"""

PRECISION_RECALL_AT_THRESHOLDS = f"""
WITH {OUTCOMES_CTE}, {CURVES_CTE}
SELECT model, label, threshold_pct,
       count(*) FILTER (positive AND probability >= threshold_pct / 100) AS tp,
       count(*) FILTER (NOT positive AND probability >= threshold_pct / 100) AS fp, positives - tp AS fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(positives, 0), 0) AS recall
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM class_sizes)
LEFT JOIN class_scores USING (model, label)
GROUP BY model, label, threshold_pct, positives
"""
