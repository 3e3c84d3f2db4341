"""Recursive DuckDB reference SQL for evolution queries. Tests compare Spark results against it."""

from bestiary.plans.models.sql import DIM_CREATURE
from bestiary.plans.quality.sql import PARENT_SPECIES_ID

_WITH_LINKS = f"""
WITH RECURSIVE
species AS (SELECT DISTINCT id FROM raw_creature_species WHERE id IS NOT NULL),
links AS (
    SELECT DISTINCT id, {PARENT_SPECIES_ID} AS parent FROM raw_creature_species
    WHERE id IS NOT NULL AND parent IN (FROM species)),
parents AS (SELECT id, min(parent) AS parent FROM links GROUP BY id)
"""

EVOLUTION_LINEAGE = f"""
{_WITH_LINKS},
descent AS (
    SELECT id, id AS root_id, 0::BIGINT AS stage, id::VARCHAR AS lineage
    FROM species ANTI JOIN parents USING (id)
    UNION ALL
    SELECT p.id, root_id, stage + 1, lineage || '>' || p.id
    FROM descent d JOIN parents p ON p.parent = d.id)
SELECT id AS species_id, root_id, stage, lineage FROM species LEFT JOIN descent USING (id)
"""

EVOLUTION_ANCESTORS = f"""
{_WITH_LINKS},
walks AS (
    SELECT id, id AS reached, [id] AS visited FROM species
    UNION ALL
    SELECT w.id, l.parent, list_append(visited, l.parent)
    FROM walks w JOIN links l ON l.id = w.reached WHERE NOT list_contains(visited, l.parent))
SELECT id AS species_id, reached AS ancestor_id, min(len(visited)) - 1 AS distance
FROM walks WHERE id <> reached GROUP BY ALL
"""

EVOLUTION_CYCLES = f"""
{_WITH_LINKS},
reach AS (
    SELECT id, parent AS reached FROM parents
    UNION
    SELECT r.id, p.parent FROM reach r JOIN parents p ON p.id = r.reached)
SELECT id AS species_id, min(reached) AS cycle_id, count(*) AS cycle_length
FROM reach GROUP BY id HAVING bool_or(reached = id)
"""

EVOLUTION_FAMILIES = f"""
{_WITH_LINKS},
neighbours AS (SELECT id, parent AS other FROM links UNION SELECT parent, id FROM links),
labels AS (
    SELECT id, id AS label FROM species WHERE id NOT IN (SELECT id FROM neighbours WHERE other < id)
    UNION
    SELECT other, label FROM labels JOIN neighbours USING (id) WHERE label < other),
members AS (SELECT id, min(label) AS family_id FROM labels GROUP BY id),
sizes AS (
    SELECT family_id, count(DISTINCT id) AS family_size,
           count(DISTINCT evolution_chain_id) AS declared_chains
    FROM members JOIN raw_creature_species USING (id) GROUP BY family_id)
SELECT id AS species_id, sizes.* FROM members JOIN sizes USING (family_id)
"""

EVOLUTION_STAT_GAIN = f"""
{_WITH_LINKS},
defaults AS (
    FROM ({DIM_CREATURE}) WHERE is_default_form AND creature_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY national_dex ORDER BY creature_id) = 1)
SELECT id AS species_id, parent AS parent_id, c.stat_tier AS child_tier, p.stat_tier AS parent_tier,
       c.stat_total - p.stat_total AS total_gain
FROM links JOIN defaults c ON c.national_dex = id JOIN defaults p ON p.national_dex = parent
WHERE id <> parent
"""
