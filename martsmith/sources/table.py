"""Table definitions and readers for source tables in the landing directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, schema (column names to Spark SQL types) and primary key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by any extra SQL expressions."""
        casts = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*casts, *extra_exprs)

    def of(
        self, spark: SparkSession, records: Sequence[Mapping[str, Any]] = ()
    ) -> DataFrame:
        """Create a small DataFrame with this table's schema. Columns missing from a record are null."""
        schema = StructType.fromDDL(self.ddl)
        return spark.createDataFrame(
            pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
        ).coalesce(1)


class TableReader(Protocol):
    """Interface for reading declared tables, such as from a ``Landing`` directory or a ``Store``."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class Landing:
    """A landing directory with one Parquet file or directory, ``<table name>.parquet``, per source table."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )


class SnapshotReader:
    """Pins each table at its first read, so all steps of a job see a consistent snapshot while new files arrive."""

    def __init__(self, reader: TableReader):
        self.spark = reader.spark
        self._tables = reader
        self._lock = Lock()
        self._first_reads: dict[str, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        with self._lock:
            if table.name not in self._first_reads:
                self._first_reads[table.name] = self._tables.read(table)
            return self._first_reads[table.name]
