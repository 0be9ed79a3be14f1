"""A catalog database of Parquet tables and views.

Parquet tables are not transactional. Losing an executor is safe, because Spark commits a job's
files only after all its tasks have succeeded. However, each table must have one writer at a time,
and a reader may see a partially committed write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tripmart.execution import register_cleanup, new_scratch_path
from tripmart.filesystem import FileSystem
from tripmart.functions.names import quoted, sql_text
from tripmart.operators.filters import filter_window
from tripmart.periods import Period
from tripmart.schemas import DATE
from tripmart.sinks.partitioning import Partition, Partitioning, partition_literal
from tripmart.tuning import limit_listing_parallelism, tuned_for_writing

# Without this table option, overwriting some partitions silently empties all the others.
_OVERWRITE_MODE = "partitionOverwriteMode"
_DYNAMIC = "dynamic"
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Enough for one shuffle partition per day over several years, so splitting a skewed day does not fragment the others.
_WRITE_BUCKETS = 1_999


class Warehouse:
    """The database ``name`` in the session catalog, created at ``location`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        location_clause = (
            f"LOCATION {sql_text(FileSystem(spark).absolute(location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse in the cluster's shared directory. ``release_scratch`` drops it."""
        warehouse = cls(
            spark, f"tripmart_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )
        register_cleanup(
            spark,
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {warehouse.name} CASCADE"),
        )
        return warehouse

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return a handle to a table or view, which need not exist yet."""
        if not name:
            raise ValueError("A table name is required")
        return Table(self.spark, self.name, name, partitioning)

    def stored_table(self, name: str) -> Table:
        """Return an existing table with its partitioning taken from the catalog. The partition column stays visible."""
        columns = self.spark.catalog.listColumns(self.table(name).name)
        return self.table(
            name,
            next(
                (Partitioning.by_value(col.name) for col in columns if col.isPartition),
                None,
            ),
        )

    def replace_view(self, name: str, query: str, **inputs: Table) -> Table:
        """Create or replace a view over ``inputs``, which the query references as ``{placeholders}``."""
        view = self.table(name)
        view_sql = query.format(
            **{placeholder: table.name for placeholder, table in inputs.items()}
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view.name} AS {view_sql}")
        return view


@dataclass(frozen=True)
class Table:
    """A catalog table. A derived partition column is added on write and hidden on read."""

    spark: SparkSession
    database: str
    short_name: str
    partitioning: Partitioning | None = None

    @property
    def name(self) -> str:
        """The qualified name, quoted for use in SQL."""
        return f"{quoted(self.database)}.{quoted(self.short_name)}"

    @property
    def layout(self) -> Partitioning:
        """The table's partitioning. Raises ``ValueError`` if the table is not partitioned."""
        if self.partitioning is None:
            raise ValueError(f"The table {self.name} is not partitioned")
        return self.partitioning

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    @property
    def schema(self) -> StructType:
        return self._visible(self.spark.table(self.name)).schema

    def beside(self, suffix: str, partitioning: Partitioning | None = None) -> Table:
        """Return a handle to the auxiliary table ``<short_name>_<suffix>`` in the same database."""
        return Table(
            self.spark, self.database, f"{self.short_name}_{suffix}", partitioning
        )

    def read(self) -> DataFrame:
        return self._visible(self.read_with_partition())

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing or opening the files of any others."""
        return self._visible(self.read_with_partition(partitions))

    def read_with_partition(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), including any derived partition column."""
        df = self.spark.table(self.name)
        return self._listed(
            df if partitions is None else df.filter(self._among(partitions))
        )

    def read_window(self, period: Period) -> DataFrame:
        """Read the rows in a period. Filtering on the time column alone would not prune partitions."""
        partitioning = self.layout
        pruned_df = filter_window(
            self.spark.table(self.name),
            partitioning.column,
            period.widened(partitioning.grain),
        )
        return filter_window(
            self._visible(self._listed(pruned_df)), partitioning.source, period
        )

    def folders_of(self, partitions: Collection[Partition]) -> dict[Partition, str]:
        """Return the directory path of each partition, whether or not it exists."""
        prefix = f"{self._details()['location']}/{self.layout.column}="
        return {
            partition: prefix
            + (_NULL_PARTITION_NAME if partition is None else str(partition))
            for partition in partitions
        }

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values of the rows in ``df``."""
        return [row[0] for row in df.select(self.layout.value()).distinct().collect()]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        fields, partition_clause = list(schema), ""
        if self.partitioning:
            partition_clause = f"OPTIONS ({_OVERWRITE_MODE} '{_DYNAMIC}') PARTITIONED BY ({self.partitioning.column})"
            if self.partitioning.derived:
                fields.append(StructField(self.partitioning.column, DATE))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_columns_ddl(fields)}) USING parquet {partition_clause}"
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def replace(self, df: DataFrame) -> Table:
        """Replace the table's schema and data with those of ``df``.

        A failure leaves the old table in place, unless the schema of a partitioned table is changing.
        """
        if not self.exists():
            self._save(df)
        elif self.partitioning is None:
            staging_table = self.beside(uuid.uuid4().hex)
            staging_table._save(df)
            self.drop()
            self.spark.sql(f"ALTER TABLE {staging_table.name} RENAME TO {self.name}")
        elif (existing_df := self.spark.table(self.name)).dtypes == self._arranged(
            df
        ).dtypes:
            partitions = [
                row[0]
                for row in existing_df.select(self.partitioning.column)
                .distinct()
                .collect()
            ]
            self.overwrite_partitions(df, replaced=partitions)
        else:
            self._save(df)
        return self

    def append(self, df: DataFrame) -> list[str]:
        """Append ``df``, matching columns by name, and return the names of any columns added to the table.

        Existing rows are not rewritten and read as null in new columns. Not idempotent: a rerun duplicates the rows.
        """
        added_columns = self.extend(df.schema)
        self._insert(self._arranged(self._in_table_order(df)), overwrite=False)
        return added_columns

    def extend(self, schema: StructType) -> list[str]:
        """Add any missing columns from ``schema``, creating the table if needed, and return their names."""
        if not self.exists():
            self.create(schema)
            return schema.names
        existing_columns = {name.lower() for name in self.schema.names}
        if new_fields := [
            field for field in schema if field.name.lower() not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_columns_ddl(new_fields)})"
            )
        return [field.name for field in new_fields]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite an unpartitioned table with ``df``, keeping the table's schema."""
        if self.partitioning:
            raise ValueError(f"The table {self.name} is partitioned")
        self._insert(self._in_table_order(df), overwrite=True)

    def overwrite_partitions(
        self, df: DataFrame, replaced: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop those in ``replaced`` that receive no rows.

        ``df`` may read from this table: the old files stay until the new ones are complete.
        """
        self.create(df.schema)
        if (
            self._details()
            .get("storage_properties", {})
            .get(_OVERWRITE_MODE, "")
            .lower()
            != _DYNAMIC
        ):
            raise ValueError(
                f"The table {self.name} must be created with {_OVERWRITE_MODE} '{_DYNAMIC}'"
            )
        fs, old_files = FileSystem(self.spark), {}
        for partition, partition_dir in (
            self.folders_of(replaced).items() if replaced else ()
        ):
            if fs.exists(partition_dir):
                old_files[partition] = next(fs.parts(partition_dir), None)
        self._insert(self._arranged(self._in_table_order(df)), overwrite=True)
        # Dynamic overwrite skips partitions that receive no rows. Detect them by checking if an old file still exists.
        self.drop_partitions(
            [
                partition
                for partition, file in old_files.items()
                if file and fs.exists(file)
            ]
        )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(self._specified(partitions))}"
            )

    def add_partitions(self, partitions: Collection[Partition]) -> None:
        """Register partitions in the catalog once their files are in place."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(self._specified(partitions))}"
        )

    def _specified(self, partitions: Collection[Partition]) -> list[str]:
        return [
            f"PARTITION ({self.layout.column} = {partition_literal(partition)})"
            for partition in partitions
        ]

    def _among(self, partitions: Collection[Partition]) -> str:
        column, predicate = self.layout.column, "false"
        if literals := [
            partition_literal(partition)
            for partition in sorted(set(partitions) - {None})
        ]:
            # Push only the range down to the metastore, because it fails on a long list of values.
            predicate = f"{column} >= {literals[0]} AND {column} <= {literals[-1]}"
            predicate += f" AND array_contains(array({', '.join(literals)}), {column})"
        return f"{predicate} OR {column} IS NULL" if None in partitions else predicate

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _listed(self, df: DataFrame) -> DataFrame:
        """List the files eagerly with limited parallelism. Spark caches the listing, and the paths stay in the JVM."""
        if self.partitioning:
            with limit_listing_parallelism(self.spark):
                df._jdf.inputFiles()
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        has_derived_column = self.partitioning is not None and self.partitioning.derived
        return df.drop(self.partitioning.column) if has_derived_column else df

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        """Align the columns with the table schema, because ``insertInto`` matches them by position."""
        schema = self.schema
        if df.columns == schema.names:
            return df
        input_columns = {name.lower() for name in df.columns}
        unknown_columns = input_columns - {name.lower() for name in schema.names}
        if unknown_columns:
            raise ValueError(
                f"The table {self.name} has no columns {sorted(unknown_columns)}"
            )
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in schema
            if field.name.lower() not in input_columns
        }
        return df.withColumns(missing_columns).select(*map(quoted, schema.names))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Add and rebalance on the derived partition column to avoid small files. Skewed partitions are split."""
        if self.partitioning is None or not self.partitioning.derived:
            return df
        column = self.partitioning.column
        return df.withColumn(column, self.partitioning.value()).hint(
            "rebalance", _WRITE_BUCKETS, column
        )

    def _save(self, df: DataFrame) -> None:
        writer = self._arranged(df).write.format("parquet").mode("overwrite")
        if self.partitioning:
            writer = writer.partitionBy(self.partitioning.column).option(
                _OVERWRITE_MODE, _DYNAMIC
            )
        with self._writing(df):
            writer.saveAsTable(self.name)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        with self._writing(df):
            df.write.insertInto(self.name, overwrite)

    @contextmanager
    def _writing(self, df: DataFrame) -> Iterator[None]:
        """Tune partitioned writes, and refresh the cached file listing afterwards if needed.

        Spark refreshes it only after a successful write, and a stream does so only in its own session.
        """
        refreshed = False
        try:
            with tuned_for_writing(df) if self.partitioning else nullcontext():
                yield
            refreshed = df.sparkSession is self.spark
        finally:
            if not refreshed and self.exists():
                self.spark.catalog.refreshTable(self.name)


def _columns_ddl(fields: Collection[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
