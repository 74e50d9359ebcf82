"""Catalog tables that jobs load, change and replace.

Parquet tables support appends, TRUNCATE and ADD COLUMNS, but not UPDATE,
DELETE, DROP COLUMN or overwriting a table while reading it. A
:class:`Table` therefore keeps its rows in version tables
(``<name>__v<n>``) and exposes them through the view ``<name>``. A change
that rewrites rows writes a complete new version first and then repoints the
view, so a failed step leaves the previous version readable, and readers
never see a half-written table. The version before the last change stays for
queries that still read it; older ones are dropped if the same object wrote
them. A new object continues with the table that it finds in the catalog.
Dropping columns only changes the view.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.operators.cleaning import delete_where, update_where


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Table:
    """A versioned table ``database.name`` in the session catalog."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.database = database
        self.name = name
        self.version = self._found_version()
        self._owned: list[str] = []

    # -- naming -----------------------------------------------------------
    @property
    def view(self) -> str:
        return f"{_quote(self.database)}.{_quote(self.name)}"

    def _version_name(self, version: int) -> str:
        return f"{_quote(self.database)}.{_quote(f'{self.name}__v{version}')}"

    @property
    def current(self) -> str:
        """Fully qualified name of the version table the view points at."""
        return self._version_name(self.version)

    def _found_version(self) -> int:
        """Version that the view in the catalog points at; 0 if there is no such table."""
        if not self.spark.catalog.tableExists(self.view):
            return 0
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.view}").where("col_name = 'View Text'").first()
        found = re.search(r"__v(\d+)`?$", described["data_type"]) if described else None
        if not found:
            raise ValueError(f"{self.view} exists but is not a versioned table")
        return int(found[1])

    def _next_version(self) -> int:
        """The next number without a table, which a step that failed may have left."""
        version = self.version + 1
        while self.spark.catalog.tableExists(self._version_name(version)):
            version += 1
        return version

    # -- reading ----------------------------------------------------------
    def read(self) -> DataFrame:
        return self.spark.table(self.view)

    @property
    def schema(self) -> T.StructType:
        return self.read().schema

    # -- whole-table changes ---------------------------------------------
    def _point_view_at(self, version_table: str, columns: str = "*") -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS SELECT {columns} FROM {version_table}")

    def _store_as_shown(self) -> None:
        """Write a version without dropped columns if the current one still has some."""
        if self.schema.names != self.spark.table(self.current).columns:
            self.replace(self.read())

    def create(self, schema: T.StructType | str) -> Table:
        """Create an empty table with ``schema`` (drops nothing that exists)."""
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        self.version = self._next_version()
        self.spark.sql(f"CREATE TABLE {self.current} ({ddl}) USING parquet")
        self._owned.append(self.current)
        self._point_view_at(self.current)
        return self

    def replace(self, df: DataFrame) -> Table:
        """Replace the content with ``df``, which may read this table.

        The new version is written in full before the view moves to it. The
        previous one stays until the next change.
        """
        previous, version = self.current, self._next_version()
        target = self._version_name(version)
        df.write.format("parquet").saveAsTable(target)
        self.version = version
        self._owned.append(target)
        self._point_view_at(target)
        for old in [t for t in self._owned if t not in (previous, target)]:
            self.spark.sql(f"DROP TABLE IF EXISTS {old}")
            self._owned.remove(old)
        return self

    def drop(self) -> None:
        """Remove a table that this object made, such as one that staged rows for other tables."""
        if self.current not in self._owned:
            raise ValueError(f"{self.view} was not made here")
        self.spark.sql(f"DROP VIEW {self.view}")
        while self._owned:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._owned.pop()}")
        self.version = 0

    def truncate(self) -> Table:
        """Empty the table and keep its schema."""
        self.spark.sql(f"TRUNCATE TABLE {self.current}")
        self.spark.catalog.refreshTable(self.current)
        return self

    # -- loading ----------------------------------------------------------
    def conform(self, df: DataFrame, by_position: bool = False, strict: bool = True) -> DataFrame:
        """Cast ``df`` to the table's columns, matched by name or by position.

        ``strict`` casts fail the load on a bad value; otherwise a bad value
        becomes null.
        """
        fields = self.schema.fields
        if by_position:
            if len(df.columns) != len(fields):
                raise ValueError(f"{len(df.columns)} columns given, table {self.name} has {len(fields)}")
            df = df.toDF(*[f.name for f in fields])
        cast = (lambda c, t: c.cast(t)) if strict else (lambda c, t: c.try_cast(t))
        return df.select(*[cast(F.col(f.name), f.dataType).alias(f.name) for f in fields])

    def append(self, df: DataFrame, by_position: bool = False, strict: bool = True) -> Table:
        """Append rows, cast to the table's schema; duplicates are kept."""
        self._store_as_shown()
        self.conform(df, by_position, strict).write.insertInto(self.current)
        self.spark.catalog.refreshTable(self.current)
        return self

    def reload(self, df: DataFrame) -> Table:
        """Empty the table, keep its schema and load ``df``."""
        if self.version == 0:
            raise ValueError(f"table {self.name} does not exist")
        return self.truncate().append(df)

    # -- row and column changes --------------------------------------------
    def update(self, assignments: Mapping[str, Column | object], where: Column | str | None = None) -> Table:
        """SQL UPDATE ... SET ... WHERE, as a rewrite into a new version."""
        return self.replace(update_where(self.read(), assignments, where))

    def delete(self, where: Column | str) -> Table:
        """SQL DELETE ... WHERE; rows where the predicate is null stay."""
        return self.replace(delete_where(self.read(), where))

    def add_columns(self, columns: Mapping[str, str]) -> Table:
        """ALTER TABLE ADD COLUMNS: new nullable columns at the end."""
        self._store_as_shown()
        ddl = ", ".join(f"{_quote(c)} {t}" for c, t in columns.items())
        self.spark.sql(f"ALTER TABLE {self.current} ADD COLUMNS ({ddl})")
        self.spark.catalog.refreshTable(self.current)
        self._point_view_at(self.current)
        return self

    def drop_columns(self, columns: Sequence[str]) -> Table:
        """ALTER TABLE DROP COLUMNS: every row and every other value stays.

        No row is written for it. The view leaves the columns out at once, the
        table's files from the next change on.
        """
        kept = self.read().drop(*columns).columns
        self._point_view_at(self.current, ", ".join(map(_quote, kept)))
        return self
