"""Readers for the input directory, which has one ``<table>.parquet`` file or folder per table."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from bestiary.sources.schemas import INPUT_SCHEMAS, RAW_TABLES

Tables = Mapping[str, DataFrame]

MAX_FILES_PER_BATCH = 1000


class LazyTables(Mapping[str, DataFrame]):
    """Mapping of table names to lazily loaded DataFrames, so a job only opens tables it uses."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES
) -> Tables:
    """Return a lazy mapping of the named raw tables in ``data_dir`` (all nine by default)."""
    return LazyTables(names, lambda name: read_input(spark, data_dir, name))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
