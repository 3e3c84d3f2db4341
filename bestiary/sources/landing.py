"""Landing zone that stores delivered lines as CSV files until they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from bestiary.sources.delivery_folder import read_lines
from bestiary.sources.folders import (
    list_committed_versions,
    writer_with_success_marker,
    glob_paths,
    next_version_path,
)

UNAVAILABLE = "unavailable"

_LINE_END = "\n"
_BYTE_ORDER_MARK = "\ufeff"


class LandingZone:
    """Versioned store of CSV files.

    Each version is a numbered folder with one partition per CSV file. Only committed versions are
    visible, so a partially written file is never treated as landed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def files(self) -> dict[str, str]:
        """Return the path to the latest version of each landed file."""
        paths = {}
        for version_path in list_committed_versions(self._spark, self._folder):
            paths |= self._files_of(version_path)
        return paths

    def sync(
        self, lines_df: DataFrame, file_names: Sequence[str], refresh: bool = False
    ) -> dict[str, str]:
        """Land the named files that are missing, or all of them if ``refresh`` is set.

        Return a status per file: ``cached`` if its copy was reused without reading ``lines_df``,
        ``downloaded`` or ``refreshed`` if it was written, or ``unavailable`` if ``lines_df`` has no
        lines for it. Any existing copy of an unavailable file is retained.
        """
        cached, fetched = self.files(), {}
        files_to_fetch = [name for name in file_names if refresh or name not in cached]
        if files_to_fetch:
            version_path = next_version_path(
                self._folder, list_committed_versions(self._spark, self._folder)
            )
            text_df = lines_df.filter(col("file_name").isin(files_to_fetch)).select(
                "file_name", _bom_safe_text()
            )
            writer_with_success_marker(text_df).partitionBy("file_name").text(
                version_path, lineSep=_LINE_END
            )
            fetched = self._files_of(version_path)

        def get_status(name: str) -> str:
            if name in fetched:
                return "refreshed" if name in cached else "downloaded"
            return UNAVAILABLE if name in files_to_fetch else "cached"

        return {name: get_status(name) for name in file_names}

    def read(self, paths: dict[str, str]) -> DataFrame:
        """Read the lines of the given landed files."""
        return read_lines(self._spark, paths, _LINE_END)

    def _files_of(self, version_path: str) -> dict[str, str]:
        partition_paths = glob_paths(self._spark, f"{version_path}/file_name=*")
        return {path.rpartition("=")[2]: path for path in partition_paths}


def _bom_safe_text() -> Column:
    """Insert a blank line before a leading BOM, which readers strip at the start of a part file."""
    line = col("line_text")
    padded_line = concat(lit(_LINE_END), line)
    return (
        when(line.startswith(_BYTE_ORDER_MARK), padded_line)
        .otherwise(line)
        .alias("line_text")
    )
