"""DuckDB reference queries for the expected output of the dataset jobs."""

from classgauge.plans.common_sql import IMAGES_CTE, display_name

_FOLDERS_CTE = f"""
{IMAGES_CTE},
folders AS (
    SELECT split_part(f.path, '/', 1) AS label, count(*) AS files, count(i.file_id) AS images
    FROM image_files f LEFT JOIN images i ON i.file_id = f.file_id
    WHERE strpos(f.path, '/') > 1 GROUP BY 1
)
"""

PREPARE_DATASET = f"""
WITH {_FOLDERS_CTE},
sizes AS (
    SELECT label, display_name, images AS total, images * 4 // 5 AS train, total - train AS test
    FROM folders JOIN class_names USING (label)
)
SELECT 'class' AS row_kind, label, display_name, 1::BIGINT AS classes, total, train, test FROM sizes
UNION ALL
SELECT 'total', 'TOTAL', NULL, count(*), coalesce(sum(total), 0)::BIGINT, coalesce(sum(train), 0)::BIGINT,
       coalesce(sum(test), 0)::BIGINT
FROM sizes
"""

SCAN_LABELLED_TREE = f"""
WITH {IMAGES_CTE}
SELECT path, label, file_name, lower(split_part(file_name, '.', -1)) AS extension,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM images
"""

SKIPPED_FILES_REPORT = r"""
SELECT CASE WHEN NOT regexp_full_match(path, '[^/]+/[^/]+') THEN 'bad_place'
            WHEN extension NOT IN ('jpg', 'jpeg', 'png', 'bmp') THEN 'bad_extension'
            WHEN split_part(path, '/', 1) NOT IN (SELECT label FROM class_names) THEN 'unlisted_class'
            ELSE 'used' END AS outcome,
       extension, count(*) AS files, coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
FROM (SELECT *, translate(regexp_extract(path, '\.([^./]*)$', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension
      FROM image_files)
GROUP BY ALL
"""

LABEL_REGISTRY = f"""
WITH {_FOLDERS_CTE}
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS tag_id, {display_name("f.label")} AS display_name, images
FROM folders f
"""

CLASS_FOLDER_AUDIT = f"""
WITH {_FOLDERS_CTE}
SELECT label,
       CASE WHEN display_name IS NULL THEN 'unlisted' WHEN f.files IS NULL THEN 'missing'
            WHEN f.images = 0 THEN 'empty' ELSE 'ready' END AS status,
       coalesce(f.files, 0) AS files, coalesce(f.images, 0) AS images
FROM folders f FULL JOIN class_names USING (label)
"""

MIN_SUPPORT_CLASSES = f"""
WITH {IMAGES_CTE}
SELECT *, images >= 54 AS eligible, images >= 54 AND rank <= 12 AS selected
FROM (SELECT label, count(*) AS images, (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS rank
      FROM images GROUP BY label)
"""
