"""DuckDB reference queries for the upload jobs."""

from classgauge.plans.common_sql import IMAGES_CTE

_BATCH_NO = "(row_number() OVER (PARTITION BY label ORDER BY file_id) - 1) // 64 + 1"

DUPLICATES_CTE = f"""
{IMAGES_CTE},
copies AS (
    SELECT file_id, label, digest, first(file_id) OVER alike AS original_id, first(label) OVER alike AS original_label,
           count(*) OVER (PARTITION BY digest) AS copies
    FROM images WHERE digest IS NOT NULL
    WINDOW alike AS (PARTITION BY digest ORDER BY label, file_id)
)
"""

UPLOAD_TRAINING_IMAGES = f"""
WITH {IMAGES_CTE},
batches AS (
    SELECT label, batch_no, count(*) AS images, count(digest) FILTER (is_first) AS ok,
           count(digest) FILTER (NOT is_first) AS duplicates, count(*) - count(digest) AS rejected
    FROM (SELECT *, {_BATCH_NO} AS batch_no,
                 row_number() OVER (PARTITION BY digest ORDER BY label, file_id) = 1 AS is_first
          FROM chosen_images)
    GROUP BY ALL
)
SELECT label, batch_no, (dense_rank() OVER (ORDER BY label) - 1)::INT AS tag_id, images, ok, duplicates, rejected,
       (sum(ok) OVER ())::BIGINT AS total_uploaded
FROM batches
"""

UPLOAD_WITH_USER_UPLOADER = f"""
WITH {IMAGES_CTE}
SELECT label, batch_no, count(*) AS images, count(digest) AS ok, 0::BIGINT AS duplicates, images - ok AS failed
FROM (SELECT label, digest, {_BATCH_NO} AS batch_no FROM chosen_images) GROUP BY label, batch_no
"""

ASSIGN_UPLOAD_BATCHES = f"""
WITH {IMAGES_CTE}
SELECT *, (row_number() OVER (batch ORDER BY file_id))::INT AS slot, (count(*) OVER batch)::INT AS batch_size
FROM (SELECT file_id, label, {_BATCH_NO} AS batch_no FROM chosen_images)
WINDOW batch AS (PARTITION BY label, batch_no)
"""

MARK_DUPLICATE_IMAGES = f"""
WITH {DUPLICATES_CTE}
SELECT file_id, label,
       CASE WHEN original_id IS NULL THEN 'Rejected' WHEN original_id = file_id THEN 'OK' ELSE 'OKDuplicate' END
           AS status,
       original_id, c.copies
FROM images LEFT JOIN copies c USING (file_id, label)
"""

CROSS_CLASS_DUPLICATES = f"""
WITH {DUPLICATES_CTE}
SELECT original_label, label AS duplicate_label, count(*) AS duplicates, count(DISTINCT digest) AS contents,
       count(*) / (SELECT count(*) FROM images i WHERE i.label = c.label) AS share
FROM copies c WHERE label <> original_label GROUP BY original_label, label
"""

UPLOAD_STATUS_REPORT = """
SELECT project, label, batch_id,
       row_number() OVER (PARTITION BY project, label ORDER BY first_at, batch_id) AS batch_no,
       ok, duplicates, results - ok - duplicates AS failed,
       (sum(ok) OVER (PARTITION BY project ORDER BY label, first_at, batch_id))::BIGINT AS uploaded_so_far
FROM (SELECT project, label, batch_id, min(uploaded_at) AS first_at, count(*) AS results,
             count(*) FILTER (status = 'OK') AS ok, count(*) FILTER (status = 'OKDuplicate') AS duplicates
      FROM (SELECT DISTINCT * FROM upload_results) GROUP BY ALL)
"""

RESUME_UPLOAD = f"""
WITH {IMAGES_CTE},
results AS (SELECT DISTINCT * EXCLUDE (label) FROM upload_results WHERE project = 'main')
SELECT file_id, label, count(result_id) AS attempts,
       first(status ORDER BY uploaded_at DESC, result_id DESC) AS last_status, {_BATCH_NO} AS batch_no
FROM chosen_images LEFT JOIN results USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM results WHERE status IN ('OK', 'OKDuplicate'))
GROUP BY file_id, label
"""
