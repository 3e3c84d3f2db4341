"""Change detection and upserts of partial deliveries into raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, equal_null, isnotnull, isnull, lit, when

from bestiary.functions.logic import any_of
from bestiary.operators.joins import salted_join, flag_matches
from bestiary.operators.merge import latest_per_key, upsert_rows, semi_join_keys
from bestiary.sources.delivery import rejected_lines, get_typed_records
from bestiary.sources.schemas import RawTable
from bestiary.sources.scratch import materialize
from bestiary.sources.warehouse import QUARANTINE, RAW, Warehouse


def get_latest_records(lines_df: DataFrame, table: RawTable) -> DataFrame:
    """Return the latest well-formed record for each non-null key, with its ``line_id``.

    The result is materialized so that the text is parsed once and joins get accurate size estimates.
    """
    records_df = get_typed_records(lines_df, table, keep=["line_id"]).dropna(
        subset=table.key
    )
    return materialize(latest_per_key(records_df, table.key, ["line_id"]))


def detect_delivery_changes(
    lines_df: DataFrame, table: RawTable, current_df: DataFrame
) -> DataFrame:
    """Return keys the delivery would insert (``new``) or update (``changed``), with ``line_id``.

    A record is unchanged if it equals any existing row for its key. Deliveries are partial, so keys
    absent from the delivery are not reported.
    """
    records_df = get_latest_records(lines_df, table)
    aliases = {
        name: f"delivered_{name}"
        for name in table.schema.names
        if name not in table.key
    }
    matched_df = salted_join(
        current_df.select(table.schema.names),
        records_df.withColumnsRenamed(aliases),
        on=table.key,
    )
    has_changes = any_of(~equal_null(name, alias) for name, alias in aliases.items())
    comparison_df = matched_df.groupBy("line_id").agg(
        bool_or(~has_changes).alias("is_same")
    )
    change_kind = when(isnull("is_same"), "new").when(~col("is_same"), "changed")
    changes_df = records_df.join(comparison_df, "line_id", "left").withColumn(
        "change_kind", change_kind
    )
    return changes_df.filter(isnotnull("change_kind")).select(
        *table.key, "change_kind", "line_id"
    )


def upsert_delivery(
    warehouse: Warehouse,
    lines_df: DataFrame,
    table: RawTable,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert one delivery file into its raw table, starting from ``initial_df`` on the first load.

    The latest record for a key replaces all existing rows for that key. Other rows are preserved,
    including duplicates and null keys. Malformed or null-key delivery records are quarantined.

    The table retains its declared columns. The returned rows also include an ``outcome`` for this
    delivery: ``inserted``, ``replaced`` or ``kept``.
    """
    lines_df = lines_df.filter(col("file_name") == table.file_name)
    warehouse.replace(
        QUARANTINE, f"{table.name}_lines", _get_invalid_lines(lines_df, table)
    )

    target_df = warehouse.read(RAW, table.name, initial_df).select(table.schema.names)
    updates_df = get_latest_records(lines_df, table).drop("line_id")
    merged_df = warehouse.replace(
        RAW, table.name, upsert_rows(target_df, updates_df, table.key)
    )

    matched_keys_df = semi_join_keys(
        target_df.select(*table.key), updates_df, table.key
    )
    update_keys_df = flag_matches(
        updates_df.select(*table.key), matched_keys_df, table.key, "is_known"
    )
    outcome = when(col("is_known"), "replaced").when(~col("is_known"), "inserted")
    flagged_df = salted_join(merged_df, update_keys_df, on=table.key, how="left")
    return flagged_df.select(
        *merged_df.columns, outcome.otherwise("kept").alias("outcome")
    )


def _get_invalid_lines(lines_df: DataFrame, table: RawTable) -> DataFrame:
    records_df = get_typed_records(lines_df, table, keep=lines_df.columns)
    null_key_df = records_df.filter(any_of(map(isnull, table.key))).select(
        lines_df.columns
    )
    return rejected_lines(lines_df).unionByName(
        null_key_df.withColumn("reason", lit("null_key"))
    )
