"""DuckDB SQL reference implementations of the upload queries, used for comparison in tests."""

from __future__ import annotations

from foldcast.functions.csv_text import MISSING_MARKERS
from foldcast.sources.schemas import DATASETS, FLATS, HOUSES, POSTS, Dataset

_DECLARED_COLUMNS = ", ".join(
    f"('{dataset.name}', {position}, '{name}', '{sql_type}', {name == dataset.label})"
    for dataset in DATASETS.values()
    for position, (name, sql_type) in enumerate(dataset.columns.items())
)

_IS_INTEGER = "regexp_full_match(value, '[+-]?[0-9]+')"
_IS_BIGINT = f"{_IS_INTEGER} AND try_cast(value AS BIGINT) IS NOT NULL"
_IS_NUMBER = (
    "regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
)

_WITH_RECORDS = rf"""
WITH declared (dataset, place, name, type, is_label) AS (VALUES {_DECLARED_COLUMNS}),
files AS (
    SELECT file_id, dataset,
           [regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(
                regexp_replace(body, '^' || chr(65279), '') || chr(10), '("[^"]*"|[^"\n])*\n')
            IF NOT regexp_full_match(line, '\r?\n')] AS lines
    FROM csv_files),
lines AS (
    SELECT *, [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
               FOR raw IN regexp_extract_all(record || ',', '(("[^"]*")+|[^,"]*),', 1)] AS fields
    FROM (SELECT file_id, unnest(lines) AS record,
                 (generate_subscripts(lines, 1) - 1)::INT AS record_no
          FROM files)),
headers AS (
    SELECT file_id, dataset, coalesce(fields, []) AS header
    FROM files LEFT JOIN (SELECT * FROM lines WHERE record_no = 0) USING (file_id)),
records AS (
    SELECT *, len(fields) = len(header) AS in_shape,
           [if(field IN {MISSING_MARKERS}, NULL, field) FOR field IN fields] AS present
    FROM lines JOIN headers USING (file_id) WHERE record_no > 0),
cells AS (
    SELECT file_id, record_no, place, name, present[list_position(header, name)] AS value,
           CASE WHEN value IS NULL THEN name NOT IN ('id', 'list_date')
                WHEN name = 'list_date' THEN regexp_full_match(value, '\d{{4}}-(0?[1-9]|1[0-2])')
                WHEN type = 'bigint' THEN {_IS_BIGINT}
                WHEN type = 'int' THEN {_IS_INTEGER} AND try_cast(value AS INT) IS NOT NULL
                WHEN type = 'double' THEN {_IS_NUMBER}
                ELSE true END AS fits
    FROM records JOIN declared USING (dataset) WHERE in_shape),
checked AS (
    SELECT *, CASE WHEN NOT in_shape THEN 'bad_shape'
                   WHEN bad_column IS NOT NULL THEN 'bad_value'
                   ELSE 'accepted' END AS outcome
    FROM records
    LEFT JOIN (SELECT file_id, record_no, arg_min(name, place) AS bad_column
               FROM cells WHERE NOT fits GROUP BY ALL) USING (file_id, record_no))
"""

CSV_FILE_AUDIT = f"""{_WITH_RECORDS}
SELECT file_id, dataset,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_value') AS bad_value
FROM headers LEFT JOIN checked USING (file_id, dataset)
GROUP BY ALL"""

CSV_REJECTED_RECORDS = f"""{_WITH_RECORDS}
SELECT file_id, record_no, outcome AS reason, bad_column, record
FROM checked WHERE outcome <> 'accepted'"""

CSV_HEADER_CHECK = f"""{_WITH_RECORDS}
SELECT file_id, label IN header AS has_label,
       concat_ws(',', list_sort([c FOR c IN wanted IF c NOT IN header])) AS absent_columns,
       concat_ws(',', list_sort([c FOR c IN header IF c NOT IN wanted AND c <> label]))
           AS extra_columns,
       [c FOR c IN header IF c <> label] = wanted AS in_order
FROM headers
JOIN (SELECT dataset, max(name) FILTER (is_label) AS label,
             list(name ORDER BY place) FILTER (NOT is_label) AS wanted
      FROM declared GROUP BY dataset) USING (dataset)"""

CSV_TYPE_INFERENCE = f"""{_WITH_RECORDS}
SELECT file_id, column_no, column_name,
       CASE WHEN count(record_no) > 0 AND count(*) FILTER ({_IS_BIGINT}) = count(*) THEN 'bigint'
            WHEN count(*) FILTER ({_IS_NUMBER}) = count(value) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_present, count(record_no) - count(value) AS n_missing
FROM (SELECT file_id, column_no, column_name, record_no, present[column_no] AS value
      FROM (SELECT file_id, generate_subscripts(header, 1)::INT AS column_no,
                   unnest(header) AS column_name
            FROM headers)
      LEFT JOIN (SELECT * FROM records WHERE in_shape) USING (file_id))
GROUP BY ALL"""


def _ingest_sql(dataset: Dataset) -> str:
    typed_columns = ", ".join(
        f"try_cast(present[list_position(header, '{name}')] AS {sql_type}) AS {name}"
        for name, sql_type in dataset.columns.items()
    )
    return f"""{_WITH_RECORDS}
    SELECT file_id, {typed_columns} FROM checked WHERE outcome = 'accepted' AND dataset = '{dataset.name}'
    """


FLAT_CSV_INGEST = _ingest_sql(FLATS)
HOUSE_CSV_INGEST = _ingest_sql(HOUSES)
POST_CSV_INGEST = _ingest_sql(POSTS)
