"""DuckDB reference queries for each stream's final result, used by tests to verify Spark output."""

from bestiary.plans.changes.sql import LATEST_REVISIONS
from bestiary.plans.ingest.sql import CLASSIFIED_LINES
from bestiary.plans.models.sql import CORE_STAT_ROLLUP, DIM_EFFORT_VALUE, TIER_OF_TOTAL
from bestiary.plans.quality.sql import STAGING_CHECKS

STREAM_EXPORT_INGEST = f"""
SELECT file_name, count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome NOT IN ('loaded', 'skipped')) AS rejected,
       count(*) FILTER (outcome = 'skipped') AS skipped
FROM ({CLASSIFIED_LINES}) GROUP BY file_name
"""

STREAM_EFFORT_VALUE = DIM_EFFORT_VALUE

STREAM_STAT_TIERS = f"""
SELECT *, {TIER_OF_TOTAL} AS stat_tier FROM ({CORE_STAT_ROLLUP}) WHERE creature_id IS NOT NULL
"""

STREAM_STAT_CHECKS = f"""
SELECT * EXCLUDE (relation) FROM ({STAGING_CHECKS}) WHERE relation = 'stg_creature_stats'
"""

STREAM_LATEST_STATS = LATEST_REVISIONS

STREAM_DAILY_REVISIONS = """
SELECT (revised_at AT TIME ZONE 'UTC')::DATE AS revised_on, stat_id, count(*) AS revisions,
       count(*) FILTER (is_delete) AS deletes,
       count(*) FILTER (received_at > revised_at + INTERVAL 1 HOUR) AS late
FROM (SELECT DISTINCT * FROM stat_revisions) GROUP BY revised_on, stat_id
"""
