"""Reference DuckDB SQL for the reports, used by the tests to validate the Spark results."""

from bestiary.plans.models.sql import CORE_STAT_ROLLUP, DIM_CREATURE, DIM_EFFORT_VALUE

TIER_DISTRIBUTION = f"""
SELECT generation_id, stat_tier, count(*) AS creatures,
       count(*) FILTER (is_legendary OR is_mythical) AS rare_creatures,
       count(*) - count(stat_total) AS without_total,
       count(*) / sum(count(*)) OVER (PARTITION BY generation_id) AS generation_share
FROM ({DIM_CREATURE}) GROUP BY generation_id, stat_tier
"""

TYPE_PAIR_PROFILE = f"""
SELECT primary_type, secondary_type, count(*) AS creatures, count(DISTINCT national_dex) AS species,
       median(stat_total)::DOUBLE AS median_total, avg(hp) AS avg_hp, avg(attack) AS avg_attack,
       avg(defense) AS avg_defense, avg(special_attack) AS avg_special_attack,
       avg(special_defense) AS avg_special_defense, avg(speed) AS avg_speed
FROM ({DIM_CREATURE}) GROUP BY primary_type, secondary_type
"""

TOP_CREATURES_BY_TYPE = f"""
SELECT generation_id, primary_type,
       row_number() OVER (PARTITION BY generation_id, primary_type
                          ORDER BY stat_total DESC, creature_id) AS place,
       creature_id, stat_total, stat_tier
FROM (SELECT DISTINCT generation_id, primary_type, creature_id, stat_total, stat_tier
      FROM ({DIM_CREATURE}))
WHERE COLUMNS(*) IS NOT NULL QUALIFY place <= 10
"""

STAT_TOTAL_RANKS = f"""
SELECT creature_id, stat_total, rank() OVER (ORDER BY stat_total DESC) AS overall_rank,
       cume_dist() OVER (ORDER BY stat_total) AS share_at_or_below
FROM ({CORE_STAT_ROLLUP})
WHERE stat_total IS NOT NULL AND creature_id IN (SELECT id FROM raw_creature)
"""

VARIANT_STAT_GAIN = f"""
WITH mart AS (FROM ({DIM_CREATURE}) WHERE creature_id IS NOT NULL),
defaults AS (
    FROM mart WHERE is_default_form
    QUALIFY row_number() OVER (PARTITION BY national_dex ORDER BY creature_id) = 1)
SELECT DISTINCT national_dex, v.creature_id, d.creature_id AS default_creature_id,
       v.stat_total - d.stat_total AS total_gain, v.stat_tier <> d.stat_tier AS tier_changed,
       v.primary_type IS DISTINCT FROM d.primary_type
           OR v.secondary_type IS DISTINCT FROM d.secondary_type AS type_changed
FROM mart v JOIN defaults d USING (national_dex) WHERE v.creature_id <> d.creature_id
"""

EFFORT_YIELD_SUMMARY = f"""
SELECT creature_id, coalesce(sum(amount), 0)::BIGINT AS total_yield,
       first(stat ORDER BY amount DESC, stat) FILTER (amount > 0) AS main_stat,
       listagg(amount || ' ' || stat, ', ' ORDER BY amount DESC, stat) AS yield_text
FROM (SELECT creature_id, stat, max(effort_value) FILTER (effort_value > 0) AS amount
      FROM ({DIM_EFFORT_VALUE}) GROUP BY creature_id, stat)
GROUP BY creature_id
"""

ABILITY_USAGE = """
SELECT a.id AS ability_id, max(a.identifier) AS ability_name, count(DISTINCT c.id) AS creatures,
       count(DISTINCT c.id) FILTER (b.slot = 3) AS hidden_creatures,
       count(DISTINCT c.species_id) AS species
FROM raw_abilities a
LEFT JOIN raw_creature_abilities b ON b.ability_id = a.id
LEFT JOIN raw_creature c ON c.id = b.creature_id
WHERE a.id IS NOT NULL GROUP BY a.id
"""

TYPE_ABILITY_AFFINITY = """
WITH held AS (
    SELECT DISTINCT creature_id, type_id, ability_id
    FROM raw_creature_types JOIN raw_creature_abilities USING (creature_id)
    WHERE type_id IN (SELECT id FROM raw_types) AND ability_id IN (SELECT id FROM raw_abilities)),
by_type AS (SELECT type_id, count(DISTINCT creature_id) AS with_type FROM held GROUP BY ALL),
by_ability AS (
    SELECT ability_id, count(DISTINCT creature_id) AS with_ability FROM held GROUP BY ALL)
SELECT type_id, ability_id, creatures, creatures / with_type AS confidence,
       confidence / (with_ability / (SELECT count(DISTINCT creature_id) FROM held)) AS lift
FROM (SELECT type_id, ability_id, count(*) AS creatures FROM held GROUP BY ALL)
JOIN by_type USING (type_id) JOIN by_ability USING (ability_id)
"""
