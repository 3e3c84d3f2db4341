"""DuckDB reference SQL for diffs, merges and history. Tests compare Spark results against it."""

from bestiary.plans.ingest.sql import delivered_records_sql
from bestiary.plans.models.sql import DIM_CREATURE
from bestiary.plans.quality.sql import union_all
from bestiary.sources.schemas import NON_LOOKUP_TABLES, RAW_TABLES, TEXT


def _latest_records_sql(name: str) -> str:
    key = RAW_TABLES[name].key
    return f"""
    FROM ({delivered_records_sql(name, "line_id")}) WHERE COLUMNS({list(key)}) IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {", ".join(key)})"""


def _changes_sql(name: str) -> str:
    table = RAW_TABLES[name]
    first_key, second_key, *_ = *table.key, "NULL"
    key_condition = " AND ".join(f"r.{column} = d.{column}" for column in table.key)
    row_condition = " AND ".join(
        f"r.{c} IS NOT DISTINCT FROM d.{c}" for c in table.schema.names
    )
    return f"""
    SELECT '{name}' AS table_name, {first_key} AS first_key, {second_key}::BIGINT AS second_key,
           if(EXISTS (FROM {name} r WHERE {key_condition}), 'changed', 'new') AS change_kind, line_id
    FROM ({_latest_records_sql(name)}) d ANTI JOIN {name} r ON {row_condition}"""


def _upsert_sql(name: str) -> str:
    return f"""
    WITH winners AS MATERIALIZED (SELECT * EXCLUDE (line_id) FROM ({_latest_records_sql(name)}))
    FROM winners
    UNION ALL
    FROM {name} ANTI JOIN winners USING ({", ".join(RAW_TABLES[name].key)})"""


def after_upsert_sql(query: str) -> str:
    """Wrap ``query`` so that it reads the raw tables with the full delivery upserted."""
    return f"""
    WITH {", ".join(f"new_{t} AS MATERIALIZED ({_upsert_sql(t)})" for t in NON_LOOKUP_TABLES)}
    FROM (WITH {", ".join(f"{t} AS (FROM new_{t})" for t in NON_LOOKUP_TABLES)} FROM ({query}))"""


def _drift_sql(name: str) -> str:
    excluded = {"id", "species_id", "creature_id", "evolution_chain_id"}
    numeric_columns = [f.name for f in RAW_TABLES[name].schema if f.dataType != TEXT]
    columns = ", ".join(
        c for c in numeric_columns if c not in excluded and not c.endswith("_order")
    )
    return f"""
    WITH cells AS (
        FROM (SELECT {columns}, 0 AS side FROM {name}
              UNION ALL SELECT {columns}, 1 FROM ({delivered_records_sql(name)}))
        UNPIVOT INCLUDE NULLS (v FOR column_name IN ({columns}))),
    shares AS (
        SELECT column_name, v, count(*) FILTER (side = 0) AS n0, count(*) FILTER (side = 1) AS n1,
               n0 / nullif(sum(n0) OVER (PARTITION BY column_name), 0) AS p0,
               n1 / nullif(sum(n1) OVER (PARTITION BY column_name), 0) AS p1
        FROM cells GROUP BY column_name, v)
    SELECT '{name}' AS table_name, column_name,
           sum(n0)::BIGINT AS rows_before, sum(n1)::BIGINT AS rows_after,
           sum(p0 * (v IS NULL)::INT) AS null_share_before,
           sum(p1 * (v IS NULL)::INT) AS null_share_after,
           if(suffix(column_name, '_id'), sum(abs(p1 - p0)) / 2, max(abs(so_far))) AS drift
    FROM (SELECT *, sum(p1 - p0) OVER (PARTITION BY column_name ORDER BY v) AS so_far FROM shares)
    GROUP BY column_name"""


EXPORT_DIFF = union_all(map(_changes_sql, NON_LOOKUP_TABLES))

EXPORT_DRIFT = union_all(map(_drift_sql, NON_LOOKUP_TABLES))

EXPORT_MART_IMPACT = f"""
WITH earlier AS MATERIALIZED ({DIM_CREATURE}),
later AS MATERIALIZED ({after_upsert_sql(DIM_CREATURE)})
SELECT *, count(*) AS row_change FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
UNION ALL
SELECT *, -count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL
"""

EXPORT_UPSERT_CREATURES = f"""
WITH winners AS ({_latest_records_sql("raw_creature")})
SELECT * EXCLUDE (line_id), if(id IN (SELECT id FROM raw_creature), 'replaced', 'inserted') outcome
FROM winners
UNION ALL
SELECT *, 'kept' FROM raw_creature ANTI JOIN winners USING (id)
"""

LATEST_REVISIONS = """
SELECT creature_id, stat_id, revision_id, base_stat, effort, is_delete, revised_at
FROM stat_revisions WHERE creature_id IS NOT NULL AND stat_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY creature_id, stat_id
                           ORDER BY revised_at DESC, revision_id DESC) = 1
"""

STAT_REVISIONS_MERGE = f"""
SELECT creature_id, stat_id, base_stat, effort, revision_id
FROM ({LATEST_REVISIONS}) WHERE NOT is_delete
UNION ALL
SELECT *, NULL FROM raw_creature_stats ANTI JOIN stat_revisions USING (creature_id, stat_id)
"""

STAT_HISTORY = """
WITH events AS (
    SELECT creature_id, stat_id, max(base_stat) AS base_stat, max(effort) AS effort,
           false AS is_delete
    FROM raw_creature_stats GROUP BY creature_id, stat_id
    UNION ALL BY NAME
    (FROM stat_revisions
     QUALIFY row_number() OVER (PARTITION BY creature_id, stat_id, revised_at
                                ORDER BY revision_id DESC) = 1))
SELECT creature_id, stat_id, revised_at AS valid_from,
       lead(revised_at) OVER (PARTITION BY creature_id, stat_id
                              ORDER BY revised_at NULLS FIRST) AS valid_to,
       base_stat, effort, revision_id
FROM events WHERE creature_id IS NOT NULL AND stat_id IS NOT NULL QUALIFY NOT is_delete
"""

DIM_CREATURE_AS_OF = f"""
WITH in_effect AS (FROM stat_revisions WHERE revised_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'),
merged AS (WITH stat_revisions AS (FROM in_effect) {STAT_REVISIONS_MERGE})
FROM (WITH raw_creature_stats AS (FROM merged) {DIM_CREATURE})
"""

DIM_CREATURE_INCREMENTAL = f"""
WITH merged AS ({STAT_REVISIONS_MERGE}),
earlier AS (SELECT DISTINCT creature_id AS id, stat_tier AS previous_tier FROM ({DIM_CREATURE})),
later AS (WITH raw_creature_stats AS (FROM merged) {DIM_CREATURE})
SELECT later.*, previous_tier FROM later JOIN earlier ON id IS NOT DISTINCT FROM creature_id
"""
