"""Parquet tables with declared schemas and idempotent overwrite and upsert operations."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidebook.operators.skew import BROADCAST_BYTES, estimate_size_bytes
from tidebook.session import glob_exists, folder_exists, freeing_shuffles

PartitionValue = date | int

SMALL_FILE_BYTES = 128 * 2**10


def build_partition_filter(column: str, values: Iterable[PartitionValue]) -> Column:
    """Build an ``IN`` filter on date or integer literals to prune partitions at planning time."""
    literals = ", ".join(map(_to_sql_literal, values))
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def _to_sql_literal(value: PartitionValue) -> str:
    return f"DATE '{value.isoformat()}'" if isinstance(value, date) else str(int(value))


def clustered(df: DataFrame, partition_by: str, *sort_by: str) -> DataFrame:
    """Rebalance and sort for a partitioned write, limiting small files and splitting large partitions."""
    return df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )


@dataclass
class Table:
    """A path-based Parquet table, optionally partitioned by one column.

    Once the table is registered in the catalog as ``name``, every write updates its metadata.
    If ``rebalanced`` is False, writes skip the shuffle, so each task should already hold many rows
    for only a few table partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    name: str | None = None
    rebalanced: bool = True

    @property
    def in_place(self) -> Self:
        """A copy of this table definition that writes without a shuffle."""
        return replace(self, rebalanced=False)

    @cached_property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether the table's folder exists."""
        return folder_exists(self.spark, self.path)

    def create(self) -> None:
        """Register the table in the catalog if it is missing, recovering any existing partitions."""
        if self.spark.catalog.tableExists(self.name):
            return
        has_files = self.exists()
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}) "
            f"USING parquet {partition_clause} LOCATION {{path}}",
            path=self.path,
        )
        if has_files:
            self._after_write()

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        return self._open([self.path] if self.exists() else [])

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        values = sorted(set(values))
        pattern = f"{self.path}/{self.partition_by}={{{','.join(map(str, values))}}}"
        paths = [pattern] if glob_exists(self.spark, pattern) else []
        return self._open(paths).filter(
            build_partition_filter(self.partition_by, values)
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "overwrite", "static")
        self._after_write(replaced_all=True)

    def replace_partitions(
        self, df: DataFrame, affected_partitions: Iterable[PartitionValue] | None = None
    ) -> None:
        """Dynamically overwrite the partitions in ``df``, which may itself read from this table.

        If given, ``affected_partitions`` must include every partition in ``df``, and only those
        are registered in the catalog. Otherwise the catalog update lists the entire table.
        """
        self._write(df, "overwrite", "dynamic")
        self._after_write(affected_partitions)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, "append", "static")
        self._after_write()

    def upsert(self, df: DataFrame, key_columns: list[str]) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        ``df`` is evaluated three times, so materialize it first.
        """
        values = self.partitions_of(df)
        unchanged_rows = self.read_partitions(values).join(df, key_columns, "left_anti")
        self.replace_partitions(
            unchanged_rows.unionByName(df.select(*unchanged_rows.columns)), values
        )

    def replace_keys(
        self, values: list[PartitionValue], keys_df: DataFrame, df: DataFrame
    ) -> None:
        """Delete rows matching ``keys_df`` from the given partitions and insert ``df``.

        ``keys_df`` and ``df`` are evaluated twice. Partitions left without rows are cleared.
        """
        unchanged_rows = self._without(self.read_partitions(values), keys_df)
        merged_rows = unchanged_rows.unionByName(df.select(*unchanged_rows.columns))
        partitions_to_clear = set(values).difference(self.partitions_of(merged_rows))
        self.replace_partitions(merged_rows, values)
        self.clear_partitions(partitions_to_clear)

    def clear(self) -> None:
        """Truncate the table by overwriting it with an empty DataFrame."""
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self.read().schema
        )
        self.overwrite(self.spark.range(0).select(*null_columns))

    def clear_partitions(self, values: Iterable[PartitionValue]) -> None:
        """Truncate the given partitions, which ``replace_partitions`` cannot do."""
        existing_partitions = self._written(values)
        for folder in map(self._folder, existing_partitions):
            self._open([]).drop(self.partition_by).write.mode("overwrite").parquet(
                folder
            )
        if existing_partitions:
            self._after_write(existing_partitions)

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join the stored rows in ``df`` with ``keys_df`` and distribute them for rewriting.

        For in-place writes with broadcastable keys, only rows from small files are shuffled, which
        compacts those files so they do not accumulate.
        """
        if self.rebalanced:
            return df.join(keys_df, keys_df.columns, "left_anti")
        if estimate_size_bytes(keys_df) > BROADCAST_BYTES:
            return df.join(keys_df, keys_df.columns, "left_anti").hint(
                "rebalance", self.partition_by
            )
        is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        small_file_rows, large_file_rows = (
            df.filter(size_filter).join(
                F.broadcast(keys_df), keys_df.columns, "left_anti"
            )
            for size_filter in (is_small_file, ~is_small_file)
        )
        return large_file_rows.union(
            small_file_rows.hint("rebalance", self.partition_by)
        )

    def _folder(self, value: PartitionValue) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _written(self, values: Iterable[PartitionValue]) -> list[PartitionValue]:
        return [
            value
            for value in set(values)
            if folder_exists(self.spark, self._folder(value))
        ]

    def _open(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.columns)

    def _write(self, df: DataFrame, mode: str, partition_overwrite_mode: str) -> None:
        df = df.selectExpr(*self._stored_columns())
        if self.partition_by and self.rebalanced:
            df = clustered(df, self.partition_by, *self.sort_by)
        elif self.partition_by:
            df = df.sortWithinPartitions(self.partition_by, *self.sort_by)
        writer = df.write.mode(mode).option(
            "partitionOverwriteMode", partition_overwrite_mode
        )
        with freeing_shuffles(df.sparkSession):
            writer.parquet(self.path, partitionBy=self.partition_by, compression="zstd")

    def _stored_columns(self) -> list[str]:
        return self.columns

    def _after_write(
        self,
        affected_partitions: Iterable[PartitionValue] | None = None,
        replaced_all: bool = False,
    ) -> None:
        """Update the catalog metadata. Only a full overwrite needs to sync every known partition."""
        if not (self.name and self.spark.catalog.tableExists(self.name)):
            return
        if affected_partitions is not None:
            self._register(self._written(affected_partitions))
        elif self.partition_by:
            action = "SYNC" if replaced_all else "ADD"
            self.spark.sql(f"REPAIR TABLE {self.name} {action} PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def _register(self, values: list[PartitionValue]) -> None:
        partition_specs = " ".join(
            f"PARTITION ({self.partition_by} = {_to_sql_literal(value)})"
            for value in values
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )


@dataclass
class CatalogTable(Table):
    """A table read through the catalog to support additive schema evolution."""

    def add_columns(self, columns: dict[str, str]) -> None:
        """Add any missing columns as nullable. Existing rows read them as null."""
        existing_columns = self.spark.table(self.name).columns
        new_column_defs = [
            f"{name} {data_type}"
            for name, data_type in columns.items()
            if name not in existing_columns
        ]
        if new_column_defs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new_column_defs)})"
            )

    def read(self) -> DataFrame:
        """Read the table with its declared columns in order, followed by any added later."""
        return self.spark.table(self.name).selectExpr(*self._stored_columns())

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions using catalog partition pruning."""
        return self.read().filter(build_partition_filter(self.partition_by, values))

    def _stored_columns(self) -> list[str]:
        added_columns = [
            name
            for name in self.spark.table(self.name).columns
            if name not in self.columns
        ]
        return self.columns + added_columns
