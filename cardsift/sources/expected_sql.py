"""DuckDB reference queries for testing the parsing and validation of delivered files."""

from cardsift.functions.expected_sql import null_if_missing
from cardsift.schema import CORE_HEADERS

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

SPLIT_LINES = f"""(
    SELECT *, line_no = min(line_no) OVER file AS is_header, first(fields) OVER (file ORDER BY line_no) AS header
    FROM (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] END AS fields
        FROM source_lines
        WHERE trim(line_text, ' ') <> '')
    WINDOW file AS (PARTITION BY file_id))"""

_CORE_FIELDS = ", ".join(
    null_if_missing(f"fields[list_position(header, '{name}')]") + f" AS {name.lower()}"
    for name in CORE_HEADERS
)

CSV_EXTRACT = f"""
SELECT file_id, line_no, {_CORE_FIELDS} FROM {SPLIT_LINES} WHERE NOT is_header AND len(fields) <= len(header)
"""

CSV_MALFORMED_LINES = f"""
SELECT file_id, line_no,
       CASE WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN len(fields) < len(header) THEN 'too_few_fields' END AS problem,
       len(header)::INT AS expected_fields, len(fields)::INT AS found_fields, line_text
FROM {SPLIT_LINES}
WHERE problem IS NOT NULL AND (is_header OR header IS NOT NULL)
"""

SOURCE_FILE_VALIDATION = f"""
SELECT file_id, n_rows, len(names)::INT AS n_columns,
       coalesce(array_to_string([name FOR name IN ['TransactionID', 'TransactionDT', 'TransactionAmt', 'isFraud']
                                 IF NOT list_contains(names, name)], ','), '') AS missing_columns,
       n_rows > 0 AND n_columns >= 2 AND missing_columns = '' AS is_valid
FROM (SELECT file_id, count(*) FILTER (NOT is_header) AS n_rows, coalesce(any_value(header), []) AS names
      FROM source_files LEFT JOIN {SPLIT_LINES} USING (file_id)
      GROUP BY file_id)
"""
