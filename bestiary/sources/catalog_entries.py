"""Manage a warehouse's entries in a Spark catalog that may be shared with other warehouses."""

import logging
from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from bestiary.functions.names import quoted

logger = logging.getLogger(__name__)

# Owner tag for entries created by a scratch run. Any warehouse may replace these.
_SCRATCH = "scratch"
_OWNER_PROPERTY = "bestiary.warehouse"


class CatalogEntries:
    """Registers external tables and views, tagged with an owner: the warehouse ``root`` or scratch.

    Only entries with the same root or the scratch tag are ever replaced.
    ``descriptions`` maps table and column names to their catalog comments.
    """

    def __init__(self, spark: SparkSession, root: str, is_scratch: bool):
        self._spark = spark
        self._root = root
        self._owner = _SCRATCH if is_scratch else root
        self._schema_lock = Lock()

    def may_replace(self, schema: str, name: str) -> bool:
        """Return whether this warehouse may create or replace the entry.

        On an ownership conflict, scratch runs return False and other runs raise ``ValueError``.
        """
        full_name = qualified_name(schema, name)
        if not self._spark.catalog.tableExists(full_name):
            return True
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {full_name}").collect())
        if properties.get(_OWNER_PROPERTY) in (self._owner, _SCRATCH) or self._holds(
            full_name
        ):
            return True
        if self._owner != _SCRATCH:
            raise ValueError(
                f"{schema}.{name} exists and does not belong to {self._owner}"
            )
        logger.warning(
            "Leaving %s.%s to its owner; this run's table has no name", schema, name
        )
        return False

    def set_table(
        self,
        schema: str,
        name: str,
        location: str,
        columns: StructType,
        descriptions: Mapping[str, str],
    ) -> None:
        column_defs = [
            f"{quoted(f.name)} {f.dataType.simpleString()}{_comment_clause(f.name, descriptions)}"
            for f in columns
        ]
        self._make_room(schema, name)
        self._spark.sql(
            f"CREATE TABLE {qualified_name(schema, name)} ({', '.join(column_defs)}) USING parquet"
            f" LOCATION {_string_literal(location)}{self._labels(name, descriptions)}"
        )

    def set_view(
        self,
        schema: str,
        name: str,
        query: str,
        columns: Sequence[str],
        descriptions: Mapping[str, str],
    ) -> None:
        column_defs = [
            quoted(column) + _comment_clause(column, descriptions) for column in columns
        ]
        self._make_room(schema, name)
        self._spark.sql(
            f"CREATE VIEW {qualified_name(schema, name)} ({', '.join(column_defs)})"
            f"{self._labels(name, descriptions)} AS {query}"
        )

    def _holds(self, full_name: str) -> bool:
        """Return whether the entry is an external table located under the warehouse root."""
        rows = self._spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
        metadata = {row.col_name: row.data_type for row in rows}
        is_under_root = metadata.get("Location", "").startswith(f"{self._root}/")
        return is_under_root and metadata.get("Type") == "EXTERNAL"

    def _make_room(self, schema: str, name: str) -> None:
        """Create the schema if needed and drop any existing entry with this name.

        Dropping a view or an external table removes only its metadata.
        """
        catalog = self._spark.catalog
        full_name = qualified_name(schema, name)
        # Dropping a schema deletes its location, so keep it separate from the table data.
        location = _string_literal(f"{self._root}/managed/{schema}")
        # Tables are written concurrently, so writers would otherwise race to create the schema.
        with self._schema_lock:
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {location}"
            )
        if catalog.tableExists(full_name):
            object_type = (
                "VIEW" if catalog.getTable(full_name).tableType == "VIEW" else "TABLE"
            )
            self._spark.sql(f"DROP {object_type} {full_name}")

    def _labels(self, name: str, descriptions: Mapping[str, str]) -> str:
        owner_property = f"'{_OWNER_PROPERTY}' = {_string_literal(self._owner)}"
        return f"{_comment_clause(name, descriptions)} TBLPROPERTIES ({owner_property})"


def qualified_name(schema: str, name: str) -> str:
    return f"{quoted(schema)}.{quoted(name)}"


def _comment_clause(name: str, descriptions: Mapping[str, str]) -> str:
    return (
        f" COMMENT {_string_literal(descriptions[name])}"
        if name in descriptions
        else ""
    )


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
