"""DuckDB reference query for the publish job. Fitted models are tested on held-out accuracy instead."""

PUBLISH_MODEL = r"""
WITH infos AS (
    SELECT info_id, written_at, len([line FOR line IN lines IF NOT contains(line, '=')]) AS broken_lines,
           [line[12:] FOR line IN lines IF starts_with(line, 'PROJECT_ID=')][-1] AS project_id,
           [line[14:] FOR line IN lines IF starts_with(line, 'ITERATION_ID=')][-1] AS iteration_id
    FROM (SELECT *, [regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')
                     FOR line IN string_split(regexp_replace(body, '\n$', ''), chr(10))] AS lines
          FROM run_info_files)
)
SELECT project_id, 'v1' AS publish_name, iteration_id, iteration_id[:8] AS short_id, info_id
FROM infos WHERE broken_lines = 0 AND project_id <> '' AND iteration_id <> ''
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY written_at DESC, info_id DESC) = 1
"""
