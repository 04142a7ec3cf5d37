"""The entry point for creating, finding, inspecting and dropping the tables of one database."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from quayside.catalog import properties
from quayside.catalog.description import FILE_FORMATS, TableDescription
from quayside.catalog.foreign import open_table
from quayside.catalog.info import TableInfo
from quayside.catalog.table import Table, build_layout_properties
from quayside.errors import InvalidDescription, TableExists
from quayside.naming import is_catalog_name, quote_identifier


class Warehouse:
    """A database in the session's catalog, created lazily with its first table.

    ``root`` is the parent directory for a new database and defaults to the session's warehouse
    directory. ``prefix`` is prepended to the database name in the catalog, which lets several
    environments share one catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        *,
        root: str | None = None,
        prefix: str = "",
    ):
        if not is_catalog_name(database):
            raise InvalidDescription("bad_name", f"{database!r} can't name a database")
        self.spark = spark
        self.database = prefix + database
        self._root = root

    def create_database(self) -> None:
        """Create the database if it does not exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)}"
        if self._root is None:
            self.spark.sql(statement)
        else:
            location = f"{self._root}/{self.database}.db"
            self.spark.sql(
                f"{statement} LOCATION :location", args={"location": location}
            )

    def table(self, name: str) -> Table:
        """Return a handle to an existing table, or raise ``TableNotFound``."""
        return open_table(self.spark, self.database, name)

    def table_exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(quote_identifier(self.database, name))

    def create_table(self, description: TableDescription) -> Table:
        """Create an empty table. A rejected description has no side effects."""
        description.validate()
        if self.table_exists(description.name):
            raise TableExists(f"{self.database}.{description.name} already exists")
        self.create_database()
        self._create(replace(description, partition_columns=()))
        return self.table(description.name)

    def ensure_table(self, description: TableDescription) -> Table:
        """Create the table if it does not exist; otherwise check that its layout matches."""
        if not self.table_exists(description.name):
            return self.create_table(description)
        table = self.table(description.name)
        table.require_layout(description)
        return table

    def drop_table(self, name: str) -> None:
        """Drop a table, including its data and partition declarations."""
        self.spark.sql(f"DROP TABLE {self.table(name).sql_name}")

    def truncate_table(self, name: str) -> None:
        """Remove a table's rows and keep its declarations."""
        self.table(name).truncate()

    def table_info(self, name: str) -> TableInfo:
        return self.table(name).info()

    def _create(self, description: TableDescription) -> None:
        comments: dict[str, str] = {}

        def build_comment_clause(comment: str | None) -> str:
            if comment is None:
                return ""
            param_name = f"comment_{len(comments)}"
            comments[param_name] = comment
            return f"COMMENT :{param_name}"

        columns_ddl = ", ".join(
            f"{quote_identifier(column.name)} {column.type} {build_comment_clause(column.comment)}"
            for column in description.columns
        )
        partition_ddl = ", ".join(
            f"{quote_identifier(name)} string" for name in description.folder_columns
        )
        codec = (
            FILE_FORMATS[description.file_format].codec
            if description.compressed
            else "none"
        )
        # Dynamic partition overwrite stages its output and replaces folders only after all tasks
        # succeed. Setting it as a table option makes this independent of the session config.
        self.spark.sql(
            f"""
            CREATE TABLE {quote_identifier(self.database, description.name)} ({columns_ddl})
            USING {description.file_format}
            OPTIONS (compression '{codec}', partitionOverwriteMode 'dynamic')
            {f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""}
            {build_comment_clause(description.comment)}
            TBLPROPERTIES ({properties.to_tblproperties_sql(build_layout_properties(description))})
            """,
            args=comments,
        )
