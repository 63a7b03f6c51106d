"""Read and write relational database tables over JDBC."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.joins import null_safe_anti_join
from tillhouse.operators.reshape import create_empty_df
from tillhouse.session import is_single_node, get_settings_by_prefix
from tillhouse.sources.scratch import materialize

SETTINGS_PREFIX = "spark.tillhouse.jdbc."

# SQLSTATE codes for "table not found" in Derby, PostgreSQL and MySQL.
_TABLE_NOT_FOUND_SQLSTATES = ("42X05", "42P01", "42S02")
_WRITE_ATTEMPTS = 3


def connection_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's ``spark.tillhouse.jdbc.*`` settings, such as url, user and password."""
    return get_settings_by_prefix(spark, SETTINGS_PREFIX)


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, visible only to this process."""
    if not is_single_node(spark) or spark.sparkContext.master.startswith(
        "local-cluster"
    ):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC-backed ``InsertOnlyTable`` with an integer primary key.

    Reads and writes use up to ``connections`` concurrent connections. Tables created by this class
    have a unique constraint on each column in ``unique``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: StructType
    key: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    unique: Collection[str] = ()

    def read(self) -> DataFrame:
        key_range = self._key_range()
        if key_range is None:
            return create_empty_df(self.spark, self.schema)
        lower_bound, upper_bound = key_range
        return self.spark.read.jdbc(
            self.url,
            self.name,
            column=self.key,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
            properties={"fetchsize": "10000", **self.properties},
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose primary key is not yet in the table, using one transaction per task.

        If an executor is lost just after committing, the retried task violates the primary key
        constraint. The insert is then retried with the rows that are still missing.
        """
        if self._key_range() is None:
            self._create()
        for attempts_left in reversed(range(_WRITE_ATTEMPTS)):
            missing_df = null_safe_anti_join(
                df.select(*self.schema.names), self.read(), [self.key]
            )
            writer = materialize(missing_df).write.option(
                "numPartitions", self.connections
            )
            try:
                writer.jdbc(self.url, self.name, "append", dict(self.properties))
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def _create(self) -> None:
        # Derby has no TEXT type and cannot index CLOB, so unique strings need a bounded VARCHAR.
        is_derby = self.url.startswith("jdbc:derby:")
        type_mapping = {
            "string": "CLOB" if is_derby else "TEXT",
            "double": "DOUBLE PRECISION",
        }
        column_defs = []
        for column in self.schema:
            data_type = column.dataType.simpleString()
            constraint = " NOT NULL PRIMARY KEY" if column.name == self.key else ""
            if column.name in self.unique:
                constraint = " UNIQUE"
                data_type = (
                    "VARCHAR(32672)"
                    if is_derby and data_type == "string"
                    else data_type
                )
            column_defs.append(
                f"{self._quoted(column.name)} {type_mapping.get(data_type, data_type)}{constraint}"
            )
        with self._statement() as statement:
            statement.executeUpdate(
                f"CREATE TABLE {self.name} ({', '.join(column_defs)})"
            )

    def _key_range(self) -> tuple[int, int] | None:
        """Return the min and max key, (0, 0) if the table is empty, or None if it is missing."""
        key = self._quoted(self.key)
        with self._statement() as statement:
            try:
                result = statement.executeQuery(
                    f"SELECT MIN({key}), MAX({key}) FROM {self.name}"
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return None
                raise
            result.next()
            return result.getLong(1), result.getLong(2)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()
