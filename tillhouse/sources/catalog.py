"""Read and write Spark catalog tables. The session configuration determines whether a Hive metastore is used."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import scratch_root, unique_name


@dataclass(frozen=True)
class CatalogDatabase:
    """A catalog database, created on first write at ``location`` or, by default, in the session's warehouse."""

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> "CatalogDatabase":
        """Return a uniquely named database for this run in the shared scratch directory."""
        name = unique_name(label)
        return cls(spark, name, f"{scratch_root(spark)}/{name}")

    def create(self) -> None:
        """Create the database if it does not exist."""
        if self.spark.catalog.databaseExists(self.name):
            return
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}"
        if self.location:
            self.spark.sql(statement + " LOCATION {location}", location=self.location)
        else:
            self.spark.sql(statement)

    def save_table(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace a table, including both its definition and its data."""
        self.create()
        df.write.saveAsTable(
            self.qualified(table), "parquet", "overwrite", list(partition_by) or None
        )
        if partition_by:
            # Without size statistics, Spark assumes a partitioned table is very large.
            self.spark.sql(
                f"ANALYZE TABLE {self.qualified(table)} COMPUTE STATISTICS NOSCAN"
            )

    def overwrite_table(self, df: DataFrame, table: str) -> None:
        """Overwrite a table's data, preserving its format, properties and column order. Create it if missing."""
        name = self.qualified(table)
        if self.spark.catalog.tableExists(name):
            df.select(*self.spark.table(name).columns).write.insertInto(
                name, overwrite=True
            )
        else:
            self.save_table(df, table)

    def read_table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name, quoted for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
