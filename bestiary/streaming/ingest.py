"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bestiary.operators.frames import union_all
from bestiary.operators.pivot import pivot
from bestiary.session import run_concurrently
from bestiary.sources.delivery import (
    LOADED,
    SKIPPED,
    list_delivered_files,
    classify_line,
    parse_records,
    rejected_lines,
)
from bestiary.sources.schemas import DECLARED_FILES
from bestiary.sources.warehouse import QUARANTINE, RAW, Warehouse
from bestiary.streaming.runner import RunningStream, start_stream

_REJECTED = "rejected"


def start_ingest(
    warehouse: Warehouse, lines_df: DataFrame, interval: str | None = None
) -> RunningStream:
    """Append valid records to their raw tables and quarantine invalid lines with a reason.

    The result has loaded, rejected and skipped counts per file, computed from the stored tables.
    """
    tables_by_file = {
        file_name: warehouse.table(RAW, table.name, columns=table.schema)
        for file_name, table in DECLARED_FILES.items()
    }
    rejected_table = warehouse.table(
        QUARANTINE, "stream_rejects", columns=rejected_lines(lines_df).schema
    )
    skipped_table = warehouse.table(QUARANTINE, "stream_skips", columns=lines_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = batch_df.withColumn("reason", classify_line()).persist()
        reason = col("reason")
        valid_df = classified_df.filter(reason == LOADED)
        try:
            outputs = {
                rejected_table: classified_df.filter(~reason.isin(LOADED, SKIPPED)),
                skipped_table: classified_df.filter(reason == SKIPPED).drop("reason"),
            }
            for file_name in list_delivered_files(valid_df):
                file_df = valid_df.filter(col("file_name") == file_name)
                outputs[tables_by_file[file_name]] = parse_records(
                    file_df, DECLARED_FILES[file_name].schema
                )
            run_concurrently(
                batch_df.sparkSession,
                lambda table: table.add_batch(outputs[table], batch_id),
                outputs,
            )
        finally:
            classified_df.unpersist()

    def count_outcomes() -> DataFrame:
        outcome_dfs = [
            rejected_table.read().select("file_name", lit(_REJECTED).alias("outcome")),
            skipped_table.read().select("file_name", lit(SKIPPED).alias("outcome")),
            *(
                table.read().select(
                    lit(name).alias("file_name"), lit(LOADED).alias("outcome")
                )
                for name, table in tables_by_file.items()
            ),
        ]
        outcomes = {outcome: outcome for outcome in (LOADED, _REJECTED, SKIPPED)}
        return pivot(
            union_all(outcome_dfs), "file_name", "outcome", lit(1), outcomes, "count"
        )

    return RunningStream(
        start_stream(warehouse, "export_ingest", lines_df, route_batch, interval),
        count_outcomes,
    )
