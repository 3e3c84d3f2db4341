"""Reference DuckDB SQL for the models over the raw tables. Tests compare Spark's output to it."""

CORE_STAT_NAMES = (
    "hp",
    "attack",
    "defense",
    "special-attack",
    "special-defense",
    "speed",
)
ALL_STAT_NAMES = (*CORE_STAT_NAMES, "accuracy", "evasion", "special")


def stat_columns_sql(
    aggregate: str, stat_names=ALL_STAT_NAMES, prefix="", data_type="BIGINT"
) -> str:
    """Build a select list with one aggregate per stat, filtered on the ``identifier`` column."""
    filters = {
        prefix + name.replace("-", "_"): f"FILTER (identifier = '{name}')"
        for name in stat_names
    }
    return ", ".join(
        f"({aggregate} {clause})::{data_type} AS {name}"
        for name, clause in filters.items()
    )


STG_CREATURE = """
SELECT id AS creature_id, identifier AS creature_name, species_id AS national_dex,
       height AS height_decimetres, weight AS weight_hectograms, base_experience,
       sort_order AS national_order, is_default <> 0 AS is_default_form
FROM raw_creature
"""

STG_CREATURE_SPECIES = """
SELECT id AS national_dex, identifier AS species_name, generation_id, evolves_from_species_id,
       capture_rate, base_happiness, is_baby <> 0 AS is_baby, is_legendary <> 0 AS is_legendary,
       is_mythical <> 0 AS is_mythical
FROM raw_creature_species
"""

STG_CREATURE_FORMS = """
SELECT id AS form_id, form_identifier, creature_id, is_default <> 0 AS is_default_form,
       is_battle_only <> 0 AS is_battle_only_form, is_mega <> 0 AS is_mega_form
FROM raw_creature_forms
"""

STG_CREATURE_STATS = "SELECT * RENAME (effort AS effort_value) FROM raw_creature_stats"

STG_CREATURE_TYPES = "SELECT * RENAME (slot AS type_slot) FROM raw_creature_types"

STG_CREATURE_ABILITIES = """
SELECT creature_id, ability_id, slot AS ability_slot, is_hidden <> 0 AS is_hidden_ability
FROM raw_creature_abilities
"""

STG_STATS = "SELECT id AS stat_id, identifier AS stat_name FROM raw_stats"

STG_TYPES = (
    "SELECT id AS type_id, identifier AS type_name, generation_id FROM raw_types"
)

STG_ABILITIES = """
SELECT id AS ability_id, identifier AS ability_name, generation_id,
       is_main_series <> 0 AS is_main_series
FROM raw_abilities
"""

NAMED_STAT_ROWS = """
SELECT v.*, s.identifier FROM raw_creature_stats v LEFT JOIN raw_stats s ON s.id = v.stat_id
"""

CORE_STAT_ROLLUP = f"""
SELECT creature_id, {stat_columns_sql("max(base_stat)", CORE_STAT_NAMES)},
       sum(base_stat)::BIGINT AS stat_total
FROM ({NAMED_STAT_ROWS}) WHERE identifier IN {CORE_STAT_NAMES} GROUP BY creature_id
"""

# Tiers from weakest to strongest, indexed by the number of thresholds the total meets.
TIER_OF_TOTAL = """
['D - Weak', 'C - Below average', 'B - Balanced', 'A - Strong', 'S - Top tier']
    [1 + len([1 FOR least_total IN [320, 420, 500, 580] IF stat_total >= least_total])]
"""


def name_in_slot_sql(kind: str, plural: str, slot: int) -> str:
    """Build a correlated subquery for creature ``c``'s maximum type or ability name in a slot."""
    return f"""(
        SELECT max(identifier) FROM raw_creature_{plural} b, raw_{plural} l
        WHERE b.creature_id = c.id AND b.slot = {slot} AND l.id = b.{kind}_id)"""


INT_CREATURE_STATS_PIVOTED = f"""
SELECT creature_id, {stat_columns_sql("max(base_stat)")} FROM ({NAMED_STAT_ROWS}) GROUP BY creature_id
"""

DIM_CREATURE = f"""
SELECT c.id AS creature_id, c.identifier AS creature_name, c.is_default <> 0 AS is_default_form,
       (SELECT listagg(f.form_identifier, ', ' ORDER BY f.id NULLS LAST, f.form_identifier)
        FROM raw_creature_forms f WHERE f.creature_id = c.id) AS forms_list,
       national_dex, generation_id, is_legendary, is_mythical, is_baby,
       {name_in_slot_sql("type", "types", 1)} AS primary_type,
       {name_in_slot_sql("type", "types", 2)} AS secondary_type,
       {name_in_slot_sql("ability", "abilities", 1)} AS ability_1,
       {name_in_slot_sql("ability", "abilities", 2)} AS ability_2,
       {name_in_slot_sql("ability", "abilities", 3)} AS hidden_ability,
       r.* EXCLUDE (creature_id), {TIER_OF_TOTAL} AS stat_tier
FROM raw_creature c
JOIN ({STG_CREATURE_SPECIES}) ON national_dex = c.species_id
LEFT JOIN ({CORE_STAT_ROLLUP}) r ON r.creature_id = c.id
"""

DIM_EFFORT_VALUE = """
SELECT c.id AS creature_id, c.identifier AS creature_name, c.species_id AS national_dex,
       s.identifier AS stat, v.effort AS effort_value
FROM raw_creature_stats v, raw_creature c, raw_stats s
WHERE c.id = v.creature_id AND s.id = v.stat_id
"""

DIM_SPECIES = f"""
WITH mart AS (FROM ({DIM_CREATURE}) WHERE creature_id IS NOT NULL)
SELECT national_dex, count(DISTINCT m.creature_id) AS variants, count(DISTINCT f.id) AS forms,
       min(m.creature_id) FILTER (is_default_form) AS default_creature_id,
       min(stat_total) AS min_total, max(stat_total) AS max_total,
       first(m.creature_id ORDER BY stat_total DESC, m.creature_id)
           FILTER (stat_total IS NOT NULL) AS strongest_creature_id,
       listagg(DISTINCT primary_type, ', ' ORDER BY primary_type) AS primary_types
FROM mart m LEFT JOIN raw_creature_forms f ON f.creature_id = m.creature_id
GROUP BY national_dex
"""

PIVOT_EFFORT_SUMS = f"""
SELECT creature_id, {stat_columns_sql("sum(effort)", prefix="ev_")}
FROM ({NAMED_STAT_ROWS}) GROUP BY creature_id
"""

PIVOT_STAT_COUNTS = f"""
SELECT creature_id, {stat_columns_sql("count(base_stat)", prefix="n_")}
FROM ({NAMED_STAT_ROWS}) GROUP BY creature_id
"""

PIVOT_STAT_MEANS = f"""
SELECT generation_id, is_legendary,
       {stat_columns_sql("avg(base_stat)", prefix="avg_", data_type="DOUBLE")}
FROM ({NAMED_STAT_ROWS})
JOIN ({STG_CREATURE}) USING (creature_id) JOIN ({STG_CREATURE_SPECIES}) USING (national_dex)
GROUP BY generation_id, is_legendary
"""

PIVOT_COLUMN_NAMES = """
WITH pairs AS (
    SELECT 'raw_stats' AS lookup_name, '' AS prefix, id, identifier FROM raw_stats
    UNION SELECT 'raw_types', 'type_', id, identifier FROM raw_types
    UNION SELECT 'raw_abilities', 'ability_', id, identifier FROM raw_abilities)
SELECT lookup_name, row_number() OVER (PARTITION BY lookup_name ORDER BY id, identifier) AS ordinal,
       id, prefix || replace(identifier, '-', '_') AS column_name,
       count(*) OVER (PARTITION BY lookup_name, column_name) > 1 AS clashes
FROM pairs WHERE id IS NOT NULL AND identifier IS NOT NULL
"""

BUILT_MODELS = {
    "stg_creature": STG_CREATURE,
    "stg_creature_species": STG_CREATURE_SPECIES,
    "stg_creature_forms": STG_CREATURE_FORMS,
    "stg_creature_stats": STG_CREATURE_STATS,
    "stg_creature_types": STG_CREATURE_TYPES,
    "stg_creature_abilities": STG_CREATURE_ABILITIES,
    "stg_stats": STG_STATS,
    "stg_types": STG_TYPES,
    "stg_abilities": STG_ABILITIES,
    "int_creature_stats_pivoted": INT_CREATURE_STATS_PIVOTED,
    "dim_creature": DIM_CREATURE,
    "dim_effort_value": DIM_EFFORT_VALUE,
}

WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, query in BUILT_MODELS.items()
)
