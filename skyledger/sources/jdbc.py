"""JDBC access to a relational database: PostgreSQL in production, or embedded Derby in local mode."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.runtime import Setting, is_local_mode, scratch_folder
from skyledger.schemas import Schema

URL_KEY = "spark.skyledger.jdbc.url"
# Spark redacts the values of keys containing "password" in its logs and plans.
_CREDENTIAL_KEYS = {
    "user": "spark.skyledger.jdbc.user",
    "password": "spark.skyledger.jdbc.password",
}
CONNECTIONS = Setting("spark.skyledger.jdbc.connections", 8)


@dataclass(frozen=True)
class Database:
    """A database client. Data goes through Spark's parallel JDBC reader and writer; the driver only runs statements."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_config(cls, spark: SparkSession) -> Database:
        """The database named by `spark.skyledger.jdbc.url`, `.user` and `.password`."""
        url = spark.conf.get(URL_KEY, None)
        if not url:
            raise RuntimeError(
                f"Set {URL_KEY} to a database that every executor can reach"
            )
        credentials = {
            name: spark.conf.get(key, None) for name, key in _CREDENTIAL_KEYS.items()
        }
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def column_types(self, schema: Schema) -> str:
        type_overrides = {
            "string": "CLOB" if self.is_derby else "TEXT",
            "double": "DOUBLE PRECISION",
        }
        return ", ".join(
            f"{name} {type_overrides.get(dtype, dtype.upper())}"
            for name, dtype in schema.items()
        )

    @contextmanager
    def _connect(self) -> Iterator:
        """Connect through Spark's connection factory so that JDBC drivers added with `--packages` are found."""
        sql = self.spark._jvm.org.apache.spark.sql
        settings = self.spark._jvm.PythonUtils.toScalaMap(
            {"url": self.url, "dbtable": "none", **self.credentials}
        )
        options = sql.execution.datasources.jdbc.JDBCOptions(settings)
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def has_table(self, name: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def insert(self, table: str, df: DataFrame, partition_col: str = "seq") -> None:
        """Append rows over a limited number of connections. The shuffle preserves full parallelism upstream."""
        writer = df.repartition(
            CONNECTIONS.get(self.spark), partition_col
        ).write.option("batchsize", 10_000)
        writer.jdbc(self.url, table, "append", dict(self.credentials))

    def read(
        self, table: str, partition_col: str = "seq", where: str = "1 = 1"
    ) -> DataFrame:
        """Read the rows matching a SQL predicate in parallel, range-partitioned on an integer column.

        Predicate pushdown is disabled because a database may compare strings differently, or not support it at all.
        """
        properties = {
            "fetchsize": "10000",
            "pushDownPredicate": "false",
            **self.credentials,
        }
        bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table} WHERE {where}) extent"
        low, high = self.spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        query = f"(SELECT * FROM {table} WHERE {where}) chosen"
        num_partitions = CONNECTIONS.get(self.spark)
        df = self.spark.read.jdbc(
            self.url,
            query,
            partition_col,
            low or 0,
            high or 0,
            num_partitions,
            properties=properties,
        )
        # A constant filter tells the optimizer when the result is empty, avoiding a shuffle in any join with it.
        return df.toDF(*map(str.lower, df.columns)).filter(lit(low is not None))


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database. In local mode, fall back to a new embedded database for the block.

    The embedded database runs in the driver JVM, opens no port and is not visible to other processes.
    """
    if spark.conf.get(URL_KEY, None) or not is_local_mode(spark):
        yield Database.from_config(spark)
        return
    # Derby would otherwise write its log into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    scratch_uri = urlparse(scratch_folder(spark, "database"))
    url = f"jdbc:derby:{'directory' if scratch_uri.scheme in ('', 'file') else 'memory'}:{scratch_uri.path}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful shutdown as an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};shutdown=true").execute()
