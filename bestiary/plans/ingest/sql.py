"""DuckDB reference SQL for the loaders. Tests compare Spark results against it."""

from bestiary.plans.models.sql import DIM_CREATURE
from bestiary.plans.quality.sql import union_all
from bestiary.sources.schemas import NON_LOOKUP_TABLES, LOOKUP_TABLES, RAW_TABLES, TEXT

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_IS_INTEGER = (
    "regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL"
)

_DECLARED_FILES_SQL = union_all(
    f"""SELECT {load_order} AS place, '{table.file_name}' AS file_name, '{table.name}' AS table_name,
               {table.schema.names} AS names,
               {[field.dataType == TEXT for field in table.schema]} AS is_text"""
    for load_order, table in enumerate(RAW_TABLES.values())
)

CLASSIFIED_LINES = f"""
SELECT *, CASE
    WHEN names IS NULL THEN 'unknown_file'
    WHEN regexp_full_match(line_text, ' *') OR line_text = array_to_string(names, ',')
        THEN 'skipped'
    WHEN NOT regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)*') OR len(fields) <> len(names)
        THEN 'broken'
    WHEN len(list_filter(fields, lambda v, i:
        v IS NOT NULL AND NOT is_text[i] AND NOT ({_IS_INTEGER.format("v")}))) > 0
        THEN 'bad_integer'
    ELSE 'loaded' END AS outcome
FROM (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
    FROM export_lines LEFT JOIN ({_DECLARED_FILES_SQL}) USING (file_name))
"""


def delivered_records_sql(name: str, *extra_columns: str) -> str:
    """Return SQL that selects the well-formed records of a raw table's file as typed rows."""
    cast_exprs = [
        f"try_cast(fields[{ordinal}] AS {field.dataType.simpleString()}) AS {field.name}"
        for ordinal, field in enumerate(RAW_TABLES[name].schema, start=1)
    ]
    return f"""
    SELECT {", ".join([*cast_exprs, *extra_columns])}
    FROM ({CLASSIFIED_LINES}) WHERE table_name = '{name}' AND outcome = 'loaded'"""


def table_sizes_sql(names) -> str:
    return union_all(
        f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names
    )


def _load_report_sql(file_predicate: str) -> str:
    return f"""
    SELECT file_name, table_name,
           CASE WHEN place > min(if(broken > 0, place, NULL)) OVER () THEN 'not_run'
                WHEN broken > 0 THEN 'failed' WHEN lines = 0 THEN 'unavailable'
                ELSE 'loaded' END AS status,
           if(status = 'loaded', records, NULL) AS row_count
    FROM (SELECT d.place, d.file_name, d.table_name, count(outcome) AS lines,
                 count(*) FILTER (outcome = 'broken') AS broken,
                 count(*) FILTER (outcome <> 'skipped') AS records
          FROM ({_DECLARED_FILES_SQL}) d LEFT JOIN ({CLASSIFIED_LINES}) USING (file_name)
          WHERE {file_predicate} GROUP BY ALL)"""


RAW_LOAD = _load_report_sql("true")

RAW_LOAD_SELECTED = f"""
SELECT table_name, coalesce(status, 'untouched') AS status, earlier.row_count AS rows_before,
       coalesce(loaded.row_count, earlier.row_count) AS rows_after
FROM ({table_sizes_sql(RAW_TABLES)}) earlier
LEFT JOIN ({_load_report_sql("file_name IN ('creature.csv', 'stats.csv')")}) loaded USING (table_name)
"""

RAW_LOAD_AUDIT = f"""
SELECT file_name, table_name, file_name IN (SELECT file_name FROM export_lines) AS file_present,
       size IS NOT NULL AS table_present, size AS row_count, count(size) OVER () = 9 AS audit_passed
FROM (SELECT file_name, table_name, coalesce(loaded.row_count, earlier.row_count) AS size
      FROM ({RAW_LOAD}) loaded LEFT JOIN ({table_sizes_sql(LOOKUP_TABLES)}) earlier USING (table_name))
"""


def _control_total_sql(table: str, column: str, data_type: str) -> str:
    value_expr = f"nullif(length({column}), 0)" if data_type == "string" else column
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count({value_expr}) AS null_count,
           sum({value_expr})::DECIMAL(38, 0) AS control_total
    FROM {table}"""


RAW_FULL_RELOAD = union_all(
    _control_total_sql(name, field.name, field.dataType.simpleString())
    for name, table in RAW_TABLES.items()
    for field in table.schema
)

CSV_INFER_TYPES = rf"""
SELECT file_name, column_name, ordinal,
       CASE WHEN column_name IN ('evolves_from_species_id', 'form_order') OR count(v) = 0
                THEN 'string'
            WHEN bool_and(v IS NULL OR {_IS_INTEGER.format("v")}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string' END AS data_type,
       count(*) FILTER (is_sound AND v IS NULL) AS null_count
FROM (SELECT *, outcome IN ('loaded', 'bad_integer') AS is_sound, names[ordinal] AS column_name,
             if(is_sound, fields[ordinal], NULL) AS v
      FROM (SELECT *, generate_subscripts(names, 1) AS ordinal FROM ({CLASSIFIED_LINES})))
GROUP BY file_name, column_name, ordinal
"""

# SQL requires static types, so this is only valid if the forms file matches the declared schema.
CSV_SCAN_INFERRED = delivered_records_sql("raw_creature_forms")

CSV_SCAN_OVERRIDES = delivered_records_sql("raw_creature_species")

CSV_LOAD_QUARANTINE = f"""
SELECT line_id, file_name, line_text, outcome AS reason
FROM ({CLASSIFIED_LINES}) WHERE outcome NOT IN ('loaded', 'skipped')
"""

EXPORT_TO_MARTS = (
    "WITH "
    + ", ".join(
        f"{name} AS MATERIALIZED ({delivered_records_sql(name)})"
        for name in NON_LOOKUP_TABLES
    )
    + DIM_CREATURE
)
