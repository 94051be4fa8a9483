"""DuckDB SQL for the queries on delivered files and shop events."""

from reviewmill.plans import inputs_sql as sql
from reviewmill.plans.inputs_sql import REVIEW_COLUMNS_SQL

_COLUMN_NAMES = REVIEW_COLUMNS_SQL.split(", ")

# Parse each file into a list of records, where each record is a list of field values.
_SPLIT_FILES = rf"""
    SELECT *, records[1] AS header,
           [name FOR name IN {sorted(_COLUMN_NAMES)} IF NOT list_contains(header, name)] AS missing
    FROM (
        SELECT file_id, file_name, content,
               [[nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                             ELSE field END, '')
                 FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                FOR line IN regexp_extract_all(
                    regexp_replace(content, '^\x{{FEFF}}', '') || chr(10),
                    '((?:"[^"]*"|[^"\n])*?)\r?\n', 1)
                IF line <> ''] AS records
        FROM review_files)"""

READ_REVIEW_FILES = f"""
    SELECT file_id, {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in _COLUMN_NAMES)}
    FROM (SELECT file_id, header, unnest(records[2:]) AS fields
          FROM ({_SPLIT_FILES}) WHERE len(missing) = 0)"""

REVIEW_FILE_AUDIT = f"""
    WITH files AS (SELECT *, coalesce(len(records), 0) = 0 AS is_empty FROM ({_SPLIT_FILES})),
    kept AS (
        SELECT file_id, count(*) AS n
        FROM ({sql.strict_rows(f"({READ_REVIEW_FILES})", "file_id")}) GROUP BY ALL)
    SELECT file_id, file_name,
           CASE WHEN is_empty THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'missing_columns' THEN array_to_string(missing, ',') END
               AS missing_columns,
           coalesce(len(files.records[2:]), 0) AS records,
           coalesce(len([r FOR r IN files.records[2:] IF len(r) < len(header)]), 0)
               AS short_records,
           coalesce(len([r FOR r IN files.records[2:] IF len(r) > len(header)]), 0)
               AS long_records,
           coalesce(n, 0) AS strict_rows,
           CASE WHEN NOT is_empty
                THEN nullif(min(file_id) OVER (PARTITION BY content), file_id) END AS copy_of
    FROM files LEFT JOIN kept USING (file_id)"""

REVIEWS_FROM_EVENTS = """
    SELECT 'R' || event_id AS review_id,
           CASE WHEN json_valid(props) THEN 'P' || json_extract_string(props, '$.k') END
               AS product_id,
           user_id::VARCHAR AS customer_id,
           CASE event_type WHEN 'error' THEN '1' WHEN 'click' THEN '2' WHEN 'signup' THEN '3'
                           WHEN 'view' THEN '4' WHEN 'purchase' THEN '5' END AS star_rating,
           CASE (event_id % 8 + 8) % 8
                WHEN 0 THEN strftime(ts, '%Y-%m-%d') WHEN 1 THEN strftime(ts, '%m-%d-%y')
                WHEN 2 THEN strftime(ts, '%m/%d/%y') WHEN 3 THEN strftime(ts, '%Y/%m/%d')
                WHEN 4 THEN strftime(ts, '%d-%m-%y') WHEN 5 THEN strftime(ts, '%d/%m/%y')
                WHEN 6 THEN 'not-a-date' END AS review_date,
           CASE WHEN (event_id % 10 + 10) % 10 < 7 THEN '1' ELSE '0' END AS verified_purchase,
           event_type || ' ' || props AS review_body
    FROM events"""
