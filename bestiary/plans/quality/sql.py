"""DuckDB reference queries for the checks and profiles, used by tests to verify Spark results.

The checks are defined independently of the suite so that a mistake in either list is caught.
"""

from typing import NamedTuple

from bestiary.plans.models.sql import CORE_STAT_NAMES, NAMED_STAT_ROWS, WITH_MODELS
from bestiary.sources.schemas import DEPENDENCY_LEVELS, RAW_TABLES, TEXT

# Maps each table that has an id (without its layer prefix) to the id column's name in staging.
_STAGING_ID_COLUMNS = {
    "creature": "creature_id",
    "creature_species": "national_dex",
    "creature_forms": "form_id",
    "stats": "stat_id",
    "types": "type_id",
    "abilities": "ability_id",
}

# (child table, raw column, parent table). Staging names the column after the parent's id.
_FOREIGN_KEYS = (
    ("creature", "species_id", "creature_species"),
    ("creature_forms", "creature_id", "creature"),
    ("creature_stats", "creature_id", "creature"),
    ("creature_types", "creature_id", "creature"),
    ("creature_abilities", "creature_id", "creature"),
    ("creature_stats", "stat_id", "stats"),
    ("creature_types", "type_id", "types"),
    ("creature_abilities", "ability_id", "abilities"),
)

PARENT_SPECIES_ID = """
CASE WHEN regexp_full_match(evolves_from_species_id, ' *[+-]?[0-9]+ *')
     THEN try_cast(evolves_from_species_id AS BIGINT) END
"""


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _not_in_sql(value: str, table: str, column: str = "id") -> str:
    return f"({value} IN (SELECT {column} FROM {table})) IS NOT TRUE"


class _Check(NamedTuple):
    """A SQL check definition. ``violations`` holds the clauses that select one row per failure."""

    relation: str
    kind: str
    column: str
    violations: str
    other: str = ""
    value: str = ""

    @property
    def labels(self) -> str:
        severity = "warn" if self.kind == "accepted_range" else "error"
        return f"""'{self.relation}' AS relation, '{self.kind}' AS check_kind,
                   '{self.column}' AS column_name, '{severity}' AS severity"""

    def counted(self) -> str:
        return f"""
        SELECT {self.labels}, count(*) AS failures,
               ['{self.relation}', '{self.other or self.relation}'] AS reads
        FROM (SELECT 1 FROM {self.relation} {self.violations})"""

    def by_value(self) -> str:
        parts = [
            f"coalesce({name}::VARCHAR, 'null')" for name in self.column.split(",")
        ]
        value = (
            " || ',' || ".join(parts) if len(parts) > 1 else self.value or self.column
        )
        return f"""
        SELECT {self.labels}, value, count(*) AS failures
        FROM (SELECT ({value})::VARCHAR AS value FROM {self.relation} {self.violations})
        GROUP BY value"""


def _not_null_check(relation: str, column: str) -> _Check:
    return _Check(relation, "not_null", column, f"WHERE {column} IS NULL")


def _primary_key_checks(relation: str, column: str) -> list[_Check]:
    duplicate_filter = f"GROUP BY {column} HAVING count({column}) > 1"
    return [
        _not_null_check(relation, column),
        _Check(relation, "unique", column, duplicate_filter),
    ]


def _unique_combination_check(relation: str, columns: str) -> _Check:
    duplicate_filter = f"GROUP BY {columns} HAVING count(*) > 1"
    return _Check(relation, "unique_combination", columns, duplicate_filter)


def _relationship_check(
    relation: str, column: str, parent: str, parent_key: str, value: str = ""
) -> _Check:
    orphan_filter = f"WHERE {column} IS NOT NULL AND {_not_in_sql(value or column, parent, parent_key)}"
    display_value = value and f"coalesce(({value})::VARCHAR, {column})"
    return _Check(
        relation, "relationships", column, orphan_filter, parent, display_value
    )


def _build_key_checks(layer: str) -> list[_Check]:
    id_columns = (
        _STAGING_ID_COLUMNS
        if layer == "stg"
        else dict.fromkeys(_STAGING_ID_COLUMNS, "id")
    )
    species = f"{layer}_creature_species"
    foreign_key = "evolves_from_species_id"
    checks = [
        _relationship_check(
            species,
            foreign_key,
            species,
            id_columns["creature_species"],
            PARENT_SPECIES_ID,
        )
    ]
    for table, column in id_columns.items():
        checks += _primary_key_checks(f"{layer}_{table}", column)
    for child, raw_column, parent in _FOREIGN_KEYS:
        column = id_columns[parent] if layer == "stg" else raw_column
        checks.append(_not_null_check(f"{layer}_{child}", column))
        checks.append(
            _relationship_check(
                f"{layer}_{child}", column, f"{layer}_{parent}", id_columns[parent]
            )
        )
    return checks


_SOURCE_CHECK_SPECS = _build_key_checks("raw")

_STAGING_CHECK_SPECS = [
    *_build_key_checks("stg"),
    _not_null_check("stg_creature_species", "generation_id"),
    _not_null_check("stg_creature_stats", "base_stat"),
    _Check(
        "stg_creature_types",
        "accepted_values",
        "type_slot",
        "WHERE type_slot NOT IN (1, 2) GROUP BY type_slot",
    ),
    _unique_combination_check("stg_creature_stats", "creature_id,stat_id"),
    _unique_combination_check("stg_creature_types", "creature_id,type_slot"),
    _unique_combination_check("stg_creature_abilities", "creature_id,ability_slot"),
]

_MISSING_EFFORT_FILTER = "WHERE " + _not_in_sql(
    "creature_id", "dim_effort_value", "creature_id"
)
_OUT_OF_RANGE_FILTER = "WHERE stat_total NOT BETWEEN 100 AND 800"

_MART_CHECK_SPECS = [
    *_primary_key_checks("int_creature_stats_pivoted", "creature_id"),
    _not_null_check("int_creature_stats_pivoted", "hp"),
    *_primary_key_checks("dim_creature", "creature_id"),
    _not_null_check("dim_creature", "primary_type"),
    _not_null_check("dim_creature", "stat_total"),
    _Check("dim_creature", "accepted_range", "stat_total", _OUT_OF_RANGE_FILTER),
    _Check(
        "dim_creature",
        "accepted_values",
        "stat_tier",
        "WHERE stat_tier NOT SIMILAR TO '[SABCD] - .*' GROUP BY stat_tier",
    ),
    _Check(
        "dim_creature",
        "reconciliation",
        "creature_id",
        _MISSING_EFFORT_FILTER,
        "dim_effort_value",
    ),
    *(
        _not_null_check("dim_effort_value", name)
        for name in ("creature_id", "stat", "effort_value")
    ),
    _unique_combination_check("dim_effort_value", "creature_id,stat"),
]


def _check_report_sql(checks: list[_Check], columns: str) -> str:
    return f"""
    {WITH_MODELS}
    SELECT {columns} FROM (
        SELECT CASE left(relation, 3) WHEN 'raw' THEN 'source' WHEN 'stg' THEN 'staging'
                    WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
               relation, check_kind, column_name, severity, failures,
               CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn'
                    ELSE 'fail' END AS status,
               reads
        FROM ({union_all(map(_Check.counted, checks))}))"""


_ALL_CHECK_SPECS = _SOURCE_CHECK_SPECS + _STAGING_CHECK_SPECS + _MART_CHECK_SPECS
_SUMMARY_COLUMNS = "relation, check_kind, column_name, failures, status"

SOURCE_CHECKS = _check_report_sql(_SOURCE_CHECK_SPECS, _SUMMARY_COLUMNS)
STAGING_CHECKS = _check_report_sql(_STAGING_CHECK_SPECS, _SUMMARY_COLUMNS)
MART_CHECKS = _check_report_sql(_MART_CHECK_SPECS, _SUMMARY_COLUMNS)
CHECKS_WITH_DEPENDENCIES = _check_report_sql(_ALL_CHECK_SPECS, "*")
CHECK_SUITE_REPORT = f"SELECT * EXCLUDE (reads) FROM ({CHECKS_WITH_DEPENDENCIES})"
CHECK_FAILING_VALUES = (
    f"{WITH_MODELS} FROM ({union_all(map(_Check.by_value, _ALL_CHECK_SPECS))})"
)

CHECK_NOT_NULL = union_all(
    f"""SELECT '{name}' AS column_name, * RENAME (effort AS effort_value)
        FROM raw_creature_stats WHERE {name} IS NULL"""
    for name in ("creature_id", "stat_id", "base_stat")
)

CHECK_UNIQUE = union_all(
    f"""SELECT 'raw_{table}' AS relation, id, count(id) AS n_records
        FROM raw_{table} GROUP BY id HAVING n_records > 1"""
    for table in _STAGING_ID_COLUMNS
)

CHECK_UNIQUE_COMBINATION = union_all(
    f"""SELECT 'stg_creature_{table}' AS relation, creature_id, {column} AS second_key,
               count(*) AS n_records
        FROM raw_creature_{table} GROUP BY creature_id, second_key HAVING n_records > 1"""
    for table, column in (
        ("stats", "stat_id"),
        ("types", "slot"),
        ("abilities", "slot"),
    )
)

CHECK_RELATIONSHIPS = union_all(
    f"""SELECT 'raw_{child}' AS relation, '{column}' AS column_name, c.{column} AS missing_id,
               c.{"id" if child == "creature" else "creature_id"} AS creature_id
        FROM raw_{child} c ANTI JOIN raw_{parent} p ON p.id = c.{column}
        WHERE c.{column} IS NOT NULL"""
    for child, column, parent in _FOREIGN_KEYS
)

CHECK_SELF_RELATIONSHIP = f"""
SELECT id AS national_dex, identifier AS species_name, evolves_from_species_id,
       if({PARENT_SPECIES_ID} IS NULL, 'malformed', 'missing') AS reason
FROM raw_creature_species
WHERE evolves_from_species_id IS NOT NULL AND {_not_in_sql(PARENT_SPECIES_ID, "raw_creature_species")}
"""

CHECK_ACCEPTED_VALUES = """
SELECT slot AS type_slot, count(*) AS n_records
FROM raw_creature_types WHERE slot NOT IN (1, 2) GROUP BY slot
"""

CHECK_ACCEPTED_RANGE = f"""
{WITH_MODELS}
SELECT creature_id, creature_name, stat_total, if(stat_total < 100, 'below', 'above') AS side
FROM dim_creature {_OUT_OF_RANGE_FILTER}
"""

CHECK_DEFAULT_VARIANT = union_all(
    f"""SELECT 'raw_{parent}' AS relation, p.id AS parent_id, count(DISTINCT c.id) AS children,
               count(DISTINCT c.id) FILTER (c.is_default <> 0) AS default_children
        FROM raw_{parent} p LEFT JOIN raw_{child} c ON c.{column} = p.id
        WHERE p.id IS NOT NULL GROUP BY p.id HAVING default_children <> 1"""
    for child, column, parent in _FOREIGN_KEYS[:2]
)

CHECK_HIDDEN_SLOT = """
SELECT creature_id, ability_id, slot AS ability_slot,
       if(slot = 3, 'flag_missing', 'flag_misplaced') AS problem
FROM raw_creature_abilities WHERE slot = 3 AND is_hidden = 0 OR slot <> 3 AND is_hidden <> 0
"""

RECONCILE_MISSING_EFFORT = f"""
{WITH_MODELS} SELECT creature_id, creature_name FROM dim_creature {_MISSING_EFFORT_FILTER}
"""

RECONCILE_EFFORT_YIELDS = f"""
{WITH_MODELS}
SELECT creature_id,
       CASE WHEN count(stat) = 0 THEN 'missing_effort'
            WHEN count(stat_tier) = 0 THEN 'missing_dimension'
            WHEN count(*) FILTER (effort_value > 0) = 0 THEN 'no_yield' END AS problem,
       count(stat) AS effort_rows
FROM (FROM dim_creature UNION ALL BY NAME FROM dim_effort_value)
WHERE creature_id IS NOT NULL GROUP BY creature_id HAVING problem IS NOT NULL
"""

RECONCILE_STAT_TOTALS = f"""
SELECT creature_id, sum(added)::BIGINT AS stat_total, sum(highest)::BIGINT AS wide_total,
       6 - count(*) AS missing_stats, count(*) FILTER (n > 1) AS repeated_stats
FROM (SELECT creature_id, sum(base_stat) AS added, max(base_stat) AS highest, count(*) AS n
      FROM ({NAMED_STAT_ROWS})
      WHERE creature_id IS NOT NULL AND base_stat IS NOT NULL AND identifier IN {CORE_STAT_NAMES}
      GROUP BY creature_id, identifier)
GROUP BY creature_id HAVING missing_stats > 0 OR repeated_stats > 0
"""


def _outcome_counts_sql(outcome_queries: dict[str, str]) -> str:
    return union_all(
        f"SELECT '{table}' AS table_name, outcome, count(*) AS row_count FROM ({query}) GROUP BY ALL"
        for table, query in outcome_queries.items()
    )


def _child_outcome_sql(
    table: str, is_used: str, is_lookup_missing: str = "false"
) -> str:
    used_creatures = (
        "(FROM raw_creature WHERE species_id IN (SELECT id FROM raw_creature_species))"
    )
    return f"""
    SELECT CASE WHEN {_not_in_sql("creature_id", used_creatures)} THEN 'no_creature'
                WHEN {is_lookup_missing} THEN 'no_lookup'
                WHEN {is_used} THEN 'used' ELSE 'ignored' END AS outcome
    FROM {table}"""


MART_ROW_ACCOUNTING = _outcome_counts_sql(
    {
        "raw_creature": f"""
            SELECT if({_not_in_sql("species_id", "raw_creature_species")}, 'no_species', 'used') outcome
            FROM raw_creature""",
        "raw_creature_species": f"""
            SELECT if({_not_in_sql("id", "raw_creature", "species_id")}, 'no_creature', 'used') outcome
            FROM raw_creature_species""",
        "raw_creature_forms": _child_outcome_sql(
            "raw_creature_forms", "form_identifier IS NOT NULL"
        ),
        "raw_creature_stats": _child_outcome_sql(
            f"({NAMED_STAT_ROWS})",
            f"identifier IN {CORE_STAT_NAMES}",
            "identifier IS NULL",
        ),
        "raw_creature_types": _child_outcome_sql(
            "raw_creature_types", "slot IN (1, 2)", _not_in_sql("type_id", "raw_types")
        ),
        "raw_creature_abilities": _child_outcome_sql(
            "raw_creature_abilities",
            "slot IN (1, 2, 3)",
            _not_in_sql("ability_id", "raw_abilities"),
        ),
    }
)


def _classified_rows_cte(name: str) -> str:
    table = RAW_TABLES[name]
    all_columns = ", ".join(table.schema.names)
    key_columns = ", ".join(table.key)
    has_null = " OR ".join(
        f"{column} IS NULL" for column in (*table.key, *table.parents)
    )
    clean_parents = {
        column: (
            p
            if RAW_TABLES[p].is_lookup
            else f"(FROM judged_{p} WHERE outcome = 'kept')"
        )
        for column, p in table.parents.items()
    }
    is_orphan = (
        " OR ".join(
            _not_in_sql(column, parent) for column, parent in clean_parents.items()
        )
        or "false"
    )
    return f"""judged_{name} AS MATERIALIZED (
        SELECT *, CASE WHEN {has_null} THEN 'null_key'
            WHEN count(DISTINCT row({all_columns})) OVER (PARTITION BY {key_columns}) > 1 THEN 'conflict'
            WHEN {is_orphan} THEN 'orphan'
            WHEN row_number() OVER (PARTITION BY {all_columns}) > 1 THEN 'repeat'
            ELSE 'kept' END AS outcome
        FROM {name})"""


_CLASSIFIED_TABLES = [name for level in DEPENDENCY_LEVELS for name in level]

RAW_QUARANTINE = f"""
WITH {", ".join(map(_classified_rows_cte, _CLASSIFIED_TABLES))}
FROM ({_outcome_counts_sql({name: "FROM judged_" + name for name in _CLASSIFIED_TABLES})})
"""

RAW_COLUMN_PROFILE = union_all(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
               {"NULL" if field.dataType == TEXT else "min(v)"}::BIGINT AS min_value,
               {"NULL" if field.dataType == TEXT else "max(v)"}::BIGINT AS max_value,
               {"max(length(v))" if field.dataType == TEXT else "NULL"}::BIGINT AS max_length
        FROM (SELECT {field.name} AS v FROM {name})"""
    for name, table in RAW_TABLES.items()
    for field in table.schema
)
