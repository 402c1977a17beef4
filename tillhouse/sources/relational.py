"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.placement import cached
from tillhouse.sources.scratch import is_local_mode, unique_name

# Prefix of the Spark config keys for the connection: ``url``, ``connections``, ``user``,
# ``password`` and any other option of Spark's JDBC source.
SETTINGS_PREFIX = "spark.tillhouse.jdbc."

_JDBC_BATCH_SIZE = "10000"
_MAX_ATTEMPTS = 3

# SQL templates that sort strings by code point, including trailing spaces. Derby pads strings and compares UTF-16,
# so it sorts on hex-encoded UTF-8 instead, with the input capped so that the result fits its largest VARCHAR.
_BINARY_COLLATION_SQL = '{} COLLATE "C"'
_DERBY_BINARY_COLLATION_SQL = "HEX_DIGITS(UTF8_BYTES(CAST({} AS VARCHAR(5000))))"
_DERBY_FUNCTIONS = {
    "UTF8_BYTES(VARCHAR(5000)) RETURNS VARCHAR(15000) FOR BIT DATA": "StringUtils.getBytesUtf8",
    "HEX_DIGITS(VARCHAR(15000) FOR BIT DATA) RETURNS VARCHAR(30000)": "Hex.encodeHexString",
}


@dataclass(frozen=True)
class RelationalDatabase:
    """A JDBC database for publishing data marts. ``connections`` limits the concurrent tasks per table.

    The database must support double-quoted identifiers, ``MOD``, ``FETCH NEXT`` and ``COLLATE "C"``,
    as PostgreSQL does.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RelationalDatabase":
        """Create an instance from the session's ``spark.tillhouse.jdbc.*`` settings."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url, settings, connections)

    @classmethod
    def from_session_or_embedded(cls, spark: SparkSession) -> "RelationalDatabase":
        """Like :meth:`from_session`, but fall back to a new embedded database in local mode if no URL is set.

        The fallback is Derby, which ships with Spark. It is only visible in-process, so it cannot be used on a cluster.
        """
        if (
            is_local_mode(spark)
            and spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None
        ):
            # Derby would otherwise leave a log file in the working directory.
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
            return cls(spark, _create_embedded_database(spark))
        return cls.from_session(spark)

    def save_table(self, df: DataFrame, table: str) -> None:
        """Drop, recreate and load a table. This is not atomic: readers may see it missing or partially loaded.

        A task that fails just after committing is retried and inserts duplicates, so the source and target
        row counts are compared and the table is rewritten on a mismatch.
        """
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(self.connections),
            **self.properties,
        }
        with cached(df) as cached_df:
            expected_count = cached_df.count()
            for _ in range(_MAX_ATTEMPTS):
                cached_df.write.jdbc(self.url, table, "overwrite", options)
                if self.count_rows(table) == expected_count:
                    return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows written to it, after {_MAX_ATTEMPTS} attempts"
        )

    def count_rows(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self._read(
            f"(SELECT COUNT(*) AS stored_rows FROM {table}) counted"
        ).first()[0]

    def read_table(self, table: str) -> DataFrame:
        """Read a whole table in parallel, partitioned by its integer columns modulo the number of connections.

        Unlike range partitioning, this needs no bounds and stays balanced when the values are skewed.
        """
        unpartitioned_df = self._read(table)
        num_partitions = self.connections
        integer_columns = [
            name
            for name, type_name in unpartitioned_df.dtypes
            if type_name in ("int", "bigint")
        ]
        if not integer_columns or num_partitions == 1:
            return unpartitioned_df
        mod_sum = " + ".join(
            f'ABS(MOD(COALESCE("{name}", 0), {num_partitions}))'
            for name in integer_columns
        )
        return self._read(
            table,
            predicates=[
                f"MOD({mod_sum}, {num_partitions}) = {i}" for i in range(num_partitions)
            ],
        )

    def read_in_slices(
        self, table: str, column: str, lowest: int, highest: int, slices: int
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column.

        ``lowest`` and ``highest`` only set the partition boundaries and do not filter. The outer partitions are
        unbounded and the first includes nulls, so every row is read exactly once.
        """
        if slices < 1:
            raise ValueError(f"slices must be at least 1, not {slices}")
        # Spark creates fewer partitions than requested unless the bounds are at least ``slices`` apart.
        upper_bound = max(highest + 1, lowest + slices)
        return self._read(
            table,
            column=column,
            lowerBound=lowest,
            upperBound=upper_bound,
            numPartitions=slices,
        )

    def read_range(
        self,
        table: str,
        descending: Sequence[str],
        ascending: Sequence[str],
        offset: int,
        limit: int,
    ) -> DataFrame:
        """Read up to ``limit`` rows starting at ``offset``, pushing sorting and pagination down to the database.

        Regardless of the database's defaults, nulls sort last and strings sort by code point, as they do in Spark.
        """
        column_types = dict(self._read(table).dtypes)
        collation_template = (
            _DERBY_BINARY_COLLATION_SQL if self._is_derby else _BINARY_COLLATION_SQL
        )
        order_by = ", ".join(
            (collation_template if column_types[name] == "string" else "{}").format(
                f'"{name}"'
            )
            + f" {direction} NULLS LAST"
            for names, direction in ((descending, "DESC"), (ascending, "ASC"))
            for name in names
        )
        pagination_clause = f"OFFSET {offset:d} ROWS FETCH NEXT {limit:d} ROWS ONLY"
        return self._read(
            f"(SELECT * FROM {table} ORDER BY {order_by} {pagination_clause}) wanted_rows"
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _read(self, table: str, **partitioning: object) -> DataFrame:
        # Disable predicate pushdown for Derby: it stores Spark's strings as CLOBs, which it cannot compare.
        options = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "pushDownPredicate": str(not self._is_derby),
            **self.properties,
        }
        return self.spark.read.jdbc(self.url, table, properties=options, **partitioning)


def _create_embedded_database(spark: SparkSession) -> str:
    url = f"jdbc:derby:memory:{unique_name('marts')};create=true"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for signature, method in _DERBY_FUNCTIONS.items():
            connection.createStatement().execute(
                f"CREATE FUNCTION {signature} LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL RETURNS NULL ON NULL INPUT"
                f" EXTERNAL NAME 'org.apache.commons.codec.binary.{method}'"
            )
    return url
