"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries."""

IMAGES_CTE = r"""
images AS (
    SELECT *, split_part(path, '/', 1) AS label, split_part(path, '/', 2) AS file_name,
           CASE WHEN octet_length(content) > 0 THEN sha256(content) END AS digest
    FROM image_files
    WHERE regexp_full_match(path, '[^/]+/[^/]*\.(?i:jpg|jpeg|png|bmp)')
),
chosen_images AS (SELECT * FROM images WHERE label IN (SELECT label FROM class_names))
"""

OUTCOMES_CTE = """
responses AS (SELECT DISTINCT ON (response_id) * FROM score_responses),
entries AS (
    SELECT response_id, entry.tag_name AS tag, min(place) AS place, arg_max(entry.probability, place) AS probability
    FROM (SELECT response_id, unnest(predictions) AS entry, generate_subscripts(predictions, 1) AS place
          FROM responses WHERE error IS NULL)
    WHERE entry.tag_name IS NOT NULL AND entry.probability BETWEEN 0 AND 1
    GROUP BY ALL
),
ranked_entries AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY probability DESC, place) AS rank FROM entries
),
outcomes AS (
    SELECT r.* EXCLUDE (predictions), top.tag IS NOT NULL AS is_scored,
           top.tag AS predicted_label, top.probability AS confidence
    FROM responses r LEFT JOIN (SELECT * FROM ranked_entries WHERE rank = 1) top USING (response_id)
),
scored AS (SELECT * FROM outcomes WHERE is_scored),
latest AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY model, file_id ORDER BY created_at DESC, response_id DESC) = 1
)
"""


def class_report(predictions: str, label_source: str | None = None) -> str:
    """``report`` over rows of (run, true_label, predicted_label), for the true labels of ``listed``."""
    return f"""
report AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS "precision",
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * correct / nullif(predicted + support, 0), 0) AS f1,
           sum(correct) OVER own_run / nullif(sum(support) OVER own_run, 0) AS accuracy,
           (row_number() OVER (own_run ORDER BY label) - 1)::INT AS class_no
    FROM (SELECT run, label, count(*) FILTER (true_label = label) AS support,
                 count(*) FILTER (predicted_label = label) AS predicted,
                 count(*) FILTER (true_label = label AND predicted_label = label) AS correct
          FROM (SELECT DISTINCT run, true_label AS label FROM {label_source or predictions}) LEFT JOIN {predictions} USING (run)
          GROUP BY ALL)
    WINDOW own_run AS (PARTITION BY run)
)
"""


def display_name(label_column: str) -> str:
    """Build a SQL expression that looks up a qualified label column's display name, falling back to the label."""
    return f"coalesce((SELECT listed.display_name FROM class_names listed WHERE listed.label = {label_column}), {label_column})"


SAVED_REPORT_CTE = class_report("saved_predictions")
MODEL_REPORT_CTE = class_report(
    "(SELECT model AS run, * FROM scored)", "(SELECT model AS run, * FROM outcomes)"
)

# One-vs-rest curve points: join each scored response to every class of its model, then accumulate TP and FP by threshold.
CURVES_CTE = """
class_sizes AS (
    SELECT model, true_label AS label, count(*) AS listed, count(*) FILTER (is_scored) AS positives,
           (sum(count(*) FILTER (is_scored)) OVER (PARTITION BY model) - positives)::BIGINT AS negatives
    FROM outcomes GROUP BY model, true_label
),
class_scores AS (
    SELECT s.model, c.label, s.true_label = c.label AS positive, coalesce(e.probability, 0) AS probability
    FROM scored s JOIN class_sizes c USING (model)
    LEFT JOIN entries e ON e.response_id = s.response_id AND e.tag = c.label
),
points AS (
    SELECT *, row_number() OVER falling AS point_no,
           (sum(new_tp) OVER falling)::BIGINT AS tp, (sum(new_fp) OVER falling)::BIGINT AS fp
    FROM (SELECT model, label, probability AS threshold,
                 count(*) FILTER (positive) AS new_tp, count(*) FILTER (NOT positive) AS new_fp
          FROM class_scores GROUP BY ALL)
    JOIN class_sizes USING (model, label)
    WINDOW falling AS (PARTITION BY model, label ORDER BY threshold DESC)
)
"""

# Rank-sum (Mann-Whitney U) AUC with mid-ranks for ties, as an independent check on the trapezoidal rule.
RANK_SUM_AUC_CTE = """
aucs AS (
    SELECT model, label, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
           coalesce((sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
                    / nullif(positives * negatives, 0), 'NaN'::DOUBLE) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY model, label ORDER BY probability)
                    + (count(*) OVER (PARTITION BY model, label, probability) - 1) / 2 AS mid_rank
          FROM class_scores)
    GROUP BY model, label
)
"""

CSV_RECORDS_CTE = r"""
csv_lines AS (
    SELECT csv_id, run, row_number() OVER (PARTITION BY csv_id ORDER BY place) - 1 AS record_no,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
               [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT csv_id, run, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM prediction_csv_files))
    WHERE line <> ''
),
csv_records AS (
    SELECT r.*, h.fields AS header, coalesce(len(r.fields) = len(h.fields), false) AS shaped,
           r.fields[list_position(h.fields, 'true_label')] AS true_label,
           r.fields[list_position(h.fields, 'predicted_label')] AS predicted_label
    FROM csv_lines r JOIN csv_lines h ON h.csv_id = r.csv_id AND h.record_no = 0
    WHERE r.record_no > 0
)
"""


def _json_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN ({value})::DOUBLE END"


def _last_json_member(document: str, key: str) -> str:
    return f"json_extract({document}, '$.*')[-list_position(list_reverse(json_keys({document})), {key})]"


def _json_number_column(document: str, key: str) -> str:
    return f'{_json_number(_last_json_member(document, repr(key)))} AS "{key}"'


SUMMARIES_CTE = f"""
summaries AS (
    SELECT * FROM (
        SELECT summary_id, run, written_at, {_json_number_column("document", "accuracy")},
               {_json_number_column("document", "macro_auc")}, {_last_json_member("document", "'per_class'")} AS per_class
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM eval_summaries))
    WHERE accuracy IS NOT NULL AND len(json_keys(per_class)) > 0
),
summary_classes AS (
    SELECT summary_id, run, label,
           {", ".join(_json_number_column("metrics", name) for name in ("precision", "recall", "f1", "auc"))},
           CASE WHEN json_type(support) IN ('BIGINT', 'UBIGINT') THEN try_cast(support AS BIGINT) END AS support,
           accuracy, macro_auc
    FROM (SELECT *, {_last_json_member("per_class", "label")} AS metrics, {_last_json_member("metrics", "'support'")} AS support
          FROM (SELECT *, unnest(list_distinct(json_keys(per_class))) AS label FROM summaries))
)
"""

EXPORTED_SCORES_CTE = """
feature_rows AS (
    SELECT DISTINCT ON (file_id) *, len(features) = 24 AND len([x FOR x IN features IF isfinite(x)]) = 24 AS usable
    FROM image_features
),
tags AS (
    SELECT * FROM exported_models
    WHERE isfinite(bias) AND len(weights) = 24 AND len([x FOR x IN weights IF isfinite(x)]) = 24
),
tag_scores AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY model, file_id)) AS weight
    FROM (SELECT model, file_id, label, tag_name, bias + list_dot_product(weights, features::DOUBLE[]) AS score
          FROM feature_rows JOIN tags ON len(features) = len(weights) WHERE usable)
),
exported_predictions AS (
    SELECT model, file_id, label AS true_label, first(tag_name ORDER BY score DESC, tag_name) AS predicted_label,
           1 / sum(weight) AS confidence, coalesce(sum(weight) FILTER (tag_name = label), 0) / sum(weight) AS true_prob
    FROM tag_scores GROUP BY model, file_id, label
)
"""
