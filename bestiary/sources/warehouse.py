"""A warehouse of tables stored under one root folder and registered in the Spark catalog."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bestiary.session import run_concurrently
from bestiary.sources.catalog_entries import CatalogEntries, qualified_name
from bestiary.sources.descriptions import SOURCE_DESCRIPTIONS
from bestiary.sources.folders import absolute_path, glob_paths
from bestiary.sources.inputs import LazyTables, Tables
from bestiary.sources.schemas import RAW_TABLES
from bestiary.sources.scratch import get_checkpoint_folder
from bestiary.sources.stored_table import StoredTable

RAW = "raw"
STAGING = "stg"
DEFAULT = "default"
QUARANTINE = "quarantine"
AUDIT = "audit"
CLEAN = "clean"
SAMPLE = "sample"
SCHEMAS = (RAW, STAGING, DEFAULT, QUARANTINE, AUDIT, CLEAN, SAMPLE)


class Warehouse:
    """A collection of tables stored at ``<root>/<schema>/<table>``.

    The file system is the source of truth, so no metastore is required. Each write also updates
    ``<schema>.<table>`` in the session catalog for SQL access.

    ``schema_names`` overrides schema names in the catalog, so several warehouses can share it.
    Overrides are trimmed and otherwise used verbatim; blank ones are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_names: Mapping[str, str] | None = None,
        is_scratch: bool = False,
    ):
        self.spark = spark
        # The catalog and the writer would resolve a relative path against different folders.
        self.root = absolute_path(spark, root).rstrip("/")
        self._names = {
            s: name.strip() for s, name in (schema_names or {}).items() if name.strip()
        }
        self._catalog = CatalogEntries(spark, self.root, is_scratch)

    @classmethod
    def fresh(
        cls, spark: SparkSession, schema_names: Mapping[str, str] | None = None
    ) -> Self:
        """Create a scratch warehouse in the session's checkpoint folder.

        It never overwrites catalog entries owned by others.
        """
        root = f"{get_checkpoint_folder(spark)}/bestiary-warehouse-{uuid4().hex}"
        return cls(spark, root, schema_names, is_scratch=True)

    def schema_name(self, schema: str) -> str:
        """Return the catalog name for a schema.

        If the default schema is overridden, audit reports go into it and its name prefixes the
        other auxiliary schemas.
        """
        if schema in (*self._names, RAW, STAGING) or DEFAULT not in self._names:
            return self._names.get(schema, schema)
        return self._names[DEFAULT] + ("" if schema == AUDIT else f"_{schema}")

    def sql_name(self, schema: str, name: str) -> str:
        """Return a table's qualified name, or a subquery over its files on a name conflict."""
        if self._may_name(schema, name):
            return qualified_name(self.schema_name(schema), name)
        return f"({self.table(schema, name).query()})"

    def table(
        self,
        schema: str,
        name: str,
        key: Sequence[str] = (),
        columns: StructType | None = None,
    ) -> StoredTable:
        publish = partial(self._publish, schema, name)
        return StoredTable(
            self.spark, self._folder(schema, name), key, columns, publish
        )

    def read(
        self, schema: str, name: str, default_df: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist, return ``default_df``, or raise if none is given."""
        table = self.table(schema, name)
        return table.read() if default_df is None or table.exists() else default_df

    def tables(self, schema: str) -> Tables:
        """Return the tables in a schema, or an empty mapping if the schema does not exist."""
        stored_tables = self._stored_in(schema)
        return LazyTables(stored_tables, lambda name: stored_tables[name].read())

    def raw_tables(self, schema: str = RAW) -> Tables:
        """Return the nine raw tables as job input. Accessing a missing table raises an error."""
        return LazyTables(RAW_TABLES, lambda name: self.read(schema, name))

    def replace(
        self,
        schema: str,
        name: str,
        df: DataFrame,
        descriptions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table, creating its schema if needed, and return the stored rows.

        ``descriptions`` maps the table name and column names to catalog comments.
        """
        can_register = self._may_name(schema, name)
        table = StoredTable(self.spark, self._folder(schema, name))
        stored_df = table.replace(df)
        if can_register:
            self._register(schema, name, table, stored_df.schema, descriptions)
        return stored_df

    def replace_all(self, schema: str, tables: Tables) -> Tables:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.spark, lambda t: self.replace(schema, t, tables[t]), tables
        )

    def replace_view(
        self,
        schema: str,
        name: str,
        query: str,
        descriptions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace a view over catalog tables without materializing it."""
        df = self.spark.sql(query)
        if not self._may_name(schema, name):
            return df
        identifier = self.schema_name(schema), name
        self._catalog.set_view(*identifier, query, df.columns, descriptions or {})
        return self.spark.table(qualified_name(*identifier))

    def attach(
        self, schema: str, descriptions: Mapping[str, str] | None = None
    ) -> None:
        """Register a schema's tables in the catalog of a session that did not write them."""
        for name, table in self._stored_in(schema).items():
            self._publish(schema, name, table, descriptions)

    def _folder(self, schema: str, name: str) -> str:
        return f"{self.root}/{schema}/{name}"

    def _stored_in(self, schema: str) -> dict[str, StoredTable]:
        folders = glob_paths(self.spark, self._folder(schema, "*"))
        names = [folder.rpartition("/")[2] for folder in folders]
        return {
            name: table
            for name in names
            if (table := self.table(schema, name)).exists()
        }

    def _may_name(self, schema: str, name: str) -> bool:
        return self._catalog.may_replace(self.schema_name(schema), name)

    def _publish(
        self,
        schema: str,
        name: str,
        table: StoredTable,
        descriptions: Mapping[str, str] | None = None,
    ) -> None:
        if self._may_name(schema, name):
            self._register(schema, name, table, table.columns(), descriptions)

    def _register(
        self,
        schema: str,
        name: str,
        table: StoredTable,
        columns: StructType,
        descriptions: Mapping[str, str] | None,
    ) -> None:
        """Register a table in the catalog, as a view if pending batches spread it over folders."""
        identifier = self.schema_name(schema), name
        comments = SOURCE_DESCRIPTIONS.get(name) or descriptions or {}
        if table.has_pending_batches():
            self._catalog.set_view(*identifier, table.query(), columns.names, comments)
        else:
            self._catalog.set_table(
                *identifier, table.live_folders()[0], columns, comments
            )
