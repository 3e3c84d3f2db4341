"""Materialize intermediate results in the shared folder set by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from bestiary.sources.folders import make_temporary_folder

_lifetime: ContextVar[ExitStack | None] = ContextVar("scratch_lifetime", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bestiary-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, Parquet also
    gives downstream steps column pruning, filter pushdown and accurate sizes for join planning.
    The files last until the enclosing ``scratch_scope`` exits or, if none, the application ends.
    """
    return _write_and_read_back(df, _new_scratch_folder(df.sparkSession))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job``, then clean up its intermediate results."""
    folder = _new_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(job(), folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up everything this thread materializes in the block on exit, even after an error.

    DataFrames that depend on those files must not be read afterwards.
    """
    with ExitStack() as stack:
        stack.callback(_lifetime.reset, _lifetime.set(stack))
        yield


def materialize_with_counts(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int, int]:
    """Materialize ``df``, counting total rows and rows matching ``condition`` in the same pass."""
    observation = Observation()
    match_count = count_if(lit(True) if condition is None else condition)
    materialized_df = materialize(
        df.observe(observation, count("*").alias("all"), match_count.alias("meeting"))
    )
    return materialized_df, observation.get["all"], observation.get["meeting"]


def _new_scratch_folder(spark: SparkSession) -> str:
    return f"{make_temporary_folder(spark, get_checkpoint_folder(spark), _lifetime.get())}/rows"


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
