"""Reference DuckDB SQL for the intermediate steps, used by the tests to validate Spark results."""

from bestiary.plans.ingest.sql import table_sizes_sql
from bestiary.plans.models.sql import (
    CORE_STAT_ROLLUP,
    STG_ABILITIES,
    STG_CREATURE,
    STG_CREATURE_ABILITIES,
    STG_CREATURE_SPECIES,
    TIER_OF_TOTAL,
)
from bestiary.sources.schemas import RAW_TABLES

RAW_TABLE_SIZES = table_sizes_sql(RAW_TABLES)

CREATURES_WITH_SPECIES = f"""
SELECT national_dex, creature_id, creature_name, is_default_form, generation_id, is_legendary,
       is_mythical, is_baby
FROM ({STG_CREATURE}) JOIN ({STG_CREATURE_SPECIES}) USING (national_dex)
"""

CREATURES_WITHOUT_SPECIES = f"""
FROM ({STG_CREATURE}) ANTI JOIN ({STG_CREATURE_SPECIES}) USING (national_dex)
"""

NAMED_ABILITIES = f"""
SELECT ability_id, creature_id, ability_slot, is_hidden_ability, ability_name
FROM ({STG_CREATURE_ABILITIES}) JOIN ({STG_ABILITIES}) USING (ability_id)
"""

ABILITY_SLOTS = f"""
SELECT creature_id, max(ability_name) FILTER (ability_slot = 1) AS ability_1,
       max(ability_name) FILTER (ability_slot = 2) AS ability_2,
       max(ability_name) FILTER (ability_slot = 3) AS hidden_ability
FROM ({NAMED_ABILITIES}) GROUP BY creature_id
"""

FORM_LISTS = """
SELECT creature_id,
       listagg(form_identifier, ', ' ORDER BY id NULLS LAST, form_identifier) AS forms_list
FROM raw_creature_forms WHERE creature_id IS NOT NULL AND form_identifier IS NOT NULL
GROUP BY creature_id
"""

CORE_STAT_TOTALS = f"""
SELECT creature_id, stat_total, {TIER_OF_TOTAL} AS stat_tier FROM ({CORE_STAT_ROLLUP})
"""
