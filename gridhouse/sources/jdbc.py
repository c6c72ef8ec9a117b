"""JDBC access to a schema in a relational database."""

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.gridhouse.jdbc."

_DERBY_VARCHAR_LIMIT = 32672


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection details, connection limit and batch size.

    The JDBC jar must be on the classpath of the Spark driver as well as the executors.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "racing"
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.gridhouse.jdbc.url``, or None if it is unset.

        The ``schema``, ``user``, ``password`` and ``connections`` settings use the same prefix.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        if not get_setting("url"):
            return None
        credentials = {
            name: get_setting(name)
            for name in ("user", "password")
            if get_setting(name)
        }
        connections = int(get_setting("connections") or cls.connections)
        return cls(
            spark,
            get_setting("url"),
            get_setting("schema") or cls.schema,
            credentials,
            connections,
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f'"{self.schema}"."{table}"'

    def column_type(self, spark_type: str) -> str:
        """Return the SQL type for a Spark type. Strings map to a type with no length limit."""
        text_type = "CLOB" if self._is_derby else "TEXT"
        return {"string": text_type, "timestamp_ntz": "TIMESTAMP"}.get(
            spark_type, spark_type.upper()
        )

    def comparable(self, column: str) -> str:
        """Return an expression for a text column that the database accepts in GROUP BY."""
        return (
            f"CAST({column} AS VARCHAR({_DERBY_VARCHAR_LIMIT}))"
            if self._is_derby
            else column
        )

    def create_missing(self, tables: Mapping[str, str]) -> None:
        """Create the schema if needed, then each missing table from its definition, in order."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            statement = connection.createStatement()
            if not _has_rows(metadata.getSchemas(None, self.schema)):
                statement.execute(f'CREATE SCHEMA "{self.schema}"')
            for name, definition in tables.items():
                if not _has_rows(metadata.getTables(None, self.schema, name, None)):
                    statement.execute(
                        f"CREATE TABLE {self.qualified(name)} ({definition})"
                    )

    def replace_views(self, views: Mapping[str, str]) -> None:
        """Create or replace views from their queries in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            metadata = connection.getMetaData()
            statement = connection.createStatement()
            try:
                for name, query in views.items():
                    if _has_rows(metadata.getTables(None, self.schema, name, None)):
                        statement.execute(f"DROP VIEW {self.qualified(name)}")
                    statement.execute(f"CREATE VIEW {self.qualified(name)} AS {query}")
                connection.commit()
            finally:
                connection.rollback()

    def count(self, name: str) -> int:
        """Return the row count of a table or view, pushing the count down to the database."""
        return self._read(
            f"(SELECT count(*) AS total FROM {self.qualified(name)}) t"
        ).first()[0]

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches, one transaction per task. A rejected row fails the job."""
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, self.qualified(table), "append", dict(self.credentials))

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on a numeric column."""
        name = self.qualified(table)
        bounds_query = f'(SELECT min("{partition_column}") AS low, max("{partition_column}") AS high FROM {name}) span'
        low, high = self._read(bounds_query).first()
        if low is None:
            return self._read(name)
        options = {
            "lowerBound": low,
            "upperBound": high + 1,
            "numPartitions": self.connections,
        }
        return self._read(name, partitionColumn=partition_column, **options)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _read(self, relation: str, **options) -> DataFrame:
        reader = self.spark.read.options(
            fetchsize=self.batch_size, preferTimestampNTZ=True, **options
        )
        return reader.jdbc(self.url, relation, properties=dict(self.credentials))

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def configured_or_embedded(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to a temporary embedded one in local mode.

    The fallback is the in-memory Apache Derby bundled with Spark. It opens no port, so only
    tasks running in the driver JVM can access it.
    """
    if configured_db := Database.from_settings(spark):
        yield configured_db
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid4().hex}"
    Database(spark, f"{url};create=true")._connect().close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true")._connect()


def _has_rows(result_set) -> bool:
    with closing(result_set):
        return result_set.next()
