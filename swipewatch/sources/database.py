"""Relational database tables accessed over JDBC.

The database's JDBC driver must be on Spark's classpath. Connection properties come from the
session: ``spark.swipewatch.jdbc.user``, ``spark.swipewatch.jdbc.password`` and so on for any option
of Spark's JDBC source.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from swipewatch.retry import with_retries
from swipewatch.session import get_conf_by_prefix
from swipewatch.sources.parquet import MicroBatchId, empty_dataframe

# Column name of a database-generated primary key.
GENERATED_KEY = "id"

_PROPERTY_PREFIX = "spark.swipewatch.jdbc."
_JDBC_BATCH_SIZE = 10_000
_DERBY_MAX_PRECISION = 31


def _time_range_filter(df: DataFrame) -> Column:
    """Build a predicate that limits each timestamp column to its min/max range in ``df``."""
    ts_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    bounds_exprs = [
        F.array(*[F.unix_micros(agg(name)) for agg in (F.min, F.max)])
        for name in ts_columns
    ]
    predicates = [
        F.col(name).between(*[F.timestamp_micros(F.lit(bound)) for bound in bounds])
        for name, bounds in zip(ts_columns, df.agg(*bounds_exprs).first())
    ]
    return reduce(and_, predicates)


@dataclass(frozen=True)
class DatabaseTable:
    """A table whose columns are all NOT NULL and whose primary key is one integer column.

    An existing table may have a generated ``id`` column instead of ``key``. That column is never
    written and is aliased to ``key`` on read. Database column names may be upper or lower case.
    """

    url: str = field(repr=False)
    name: str
    schema: str
    key: str
    indexed: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    max_connections: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel by key range. Return no rows if it does not exist."""
        if not self.exists(spark):
            return empty_dataframe(spark, self.schema)
        key = self._stored_key(spark)
        bounds_query = (
            f'SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {self.name}'
        )
        min_key, max_key = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        return self._read_between(spark, min_key or 0, max_key or 0)

    def read_where(self, spark: SparkSession, condition: Column) -> DataFrame:
        """Read the rows that match ``condition``, pushing the filter down to the database.

        Recent rows have adjacent keys, so the read is partitioned by key modulo instead of by range.
        """
        if not self.exists(spark):
            return empty_dataframe(spark, self.schema)
        key = self._stored_key(spark)
        num_partitions = self.max_connections
        predicates = [
            f'ABS(MOD("{key}", {num_partitions})) = {i}' for i in range(num_partitions)
        ]
        properties = {"fetchsize": str(_JDBC_BATCH_SIZE)} | self._options(spark)
        df = spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=properties
        )
        return self._typed(df.withColumnRenamed(key, self.key)).filter(condition)

    def type_of(self, spark: SparkSession, column: str) -> DataType:
        """Return the column's type in the database, which may be narrower than in ``schema``."""
        self.create_if_missing(spark)
        return self._stored_columns(spark)[column].dataType

    def append(self, df: DataFrame, retries: int = 2) -> None:
        """Insert rows idempotently, skipping those that already exist.

        Input keys must be unique. A key that already exists with different values is an error.
        """
        spark = df.sparkSession
        self.create_if_missing(spark)
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        if min_key is None:
            return
        has_key = self.key in self._stored_columns(spark)
        insert = self._insert_by_key if has_key else self._insert_without_key
        insert(self._typed(df), min_key, max_key, retries)

    def append_once(self, df: DataFrame, batch_id: MicroBatchId) -> None:
        """Append a micro-batch idempotently. A replayed batch has identical rows and timestamps."""
        self.append(df)

    def _insert_by_key(
        self, df: DataFrame, min_key: int, max_key: int, retries: int
    ) -> None:
        """Insert rows with new keys. All keys must be between ``min_key`` and ``max_key`` inclusive.

        Each task inserts in one transaction. If a task is lost after it commits, its retry violates
        the primary key constraint; the load then restarts with the rows that are still missing.
        """
        spark = df.sparkSession
        existing_df = self._read_between(spark, min_key, max_key)
        row_hash = F.xxhash64(*df.columns)
        joined_df = df.join(
            existing_df.select(self.key, row_hash.alias("_stored")), self.key, "left"
        )
        conflict_expr = F.when(row_hash != F.col("_stored"), F.col(self.key))
        conflict_key, n_missing = joined_df.agg(
            F.min(conflict_expr), F.count_if(F.isnull("_stored"))
        ).first()
        if conflict_key is not None:
            raise ValueError(
                f"{self.name} holds a different row with {self.key} {conflict_key}"
            )

        def insert_missing() -> None:
            writer = (
                df.join(existing_df, self.key, "anti")
                .write.format("jdbc")
                .mode("append")
            )
            writer.options(
                batchsize=_JDBC_BATCH_SIZE, numPartitions=self.max_connections
            )
            writer.options(**self._options(spark), dbtable=self.name).save()

        if n_missing:
            with_retries(insert_missing, retries)

    def _insert_without_key(
        self, df: DataFrame, min_key: int, max_key: int, retries: int
    ) -> None:
        """Insert rows that match no existing row on all non-key columns, including timestamps.

        With a generated key, a retried task could insert duplicates. Tasks therefore write to a
        keyed staging table, and the database moves the rows to the target in one transaction.
        """
        spark = df.sparkSession
        db_columns = self._stored_columns(df.sparkSession)
        value_columns = [column for column in df.columns if column != self.key]
        existing_df = self.read_where(spark, _time_range_filter(df))
        staging = replace(self, name=f"{self.name}_incoming", indexed=())
        staging.create_if_missing(spark)
        staged_rows_sql = (
            f'{staging.name} WHERE "{self.key}" BETWEEN {min_key} AND {max_key}'
        )
        # An interrupted load may have left rows in the staging table.
        self.execute(spark, f"DELETE FROM {staged_rows_sql}")
        staging._insert_by_key(
            self._typed(df.join(existing_df, value_columns, "anti")),
            min_key,
            max_key,
            retries,
        )

        target_columns = ", ".join(
            f'"{db_columns[column].name}"' for column in value_columns
        )
        source_columns = ", ".join(f'"{column}"' for column in value_columns)
        insert_sql = f"INSERT INTO {self.name} ({target_columns}) SELECT {source_columns} FROM {staged_rows_sql}"
        self.execute(spark, insert_sql, f"DELETE FROM {staged_rows_sql}")

    def exists(self, spark: SparkSession) -> bool:
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as tables:
                return tables.next()

    def create_if_missing(
        self, spark: SparkSession, generates_key: bool = False
    ) -> None:
        if not self.exists(spark):
            self.execute(spark, *self.definition(generates_key))

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._connection(spark) as connection, closing(
            connection.createStatement()
        ) as stmt:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    stmt.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def definition(self, generates_key: bool = False) -> list[str]:
        """Return the DDL statements that create the table with its key, constraints and indexes."""
        types = {
            column.name: self._sql_type(column)
            for column in StructType.fromDDL(self.schema)
        }
        key, key_type = self.key, types.pop(self.key)
        if generates_key:
            key = GENERATED_KEY
            key_type = f"{key_type} GENERATED ALWAYS AS IDENTITY"
        clauses = [f'"{key}" {key_type} NOT NULL PRIMARY KEY']
        clauses += [f'"{name}" {sql_type} NOT NULL' for name, sql_type in types.items()]
        for name, values in self.allowed_values.items():
            quoted_values = ", ".join(f"'{value}'" for value in values)
            clauses.append(f'CHECK ("{name}" IN ({quoted_values}))')
        indexes = [
            f'CREATE INDEX {self.name}_{name} ON {self.name} ("{name}")'
            for name in self.indexed
            if types[name] != "CLOB"
        ]
        return [f"CREATE TABLE {self.name} ({', '.join(clauses)})", *indexes]

    def _sql_type(self, column: StructField) -> str:
        is_derby = self.url.startswith("jdbc:derby:")
        dtype = column.dataType
        if values := self.allowed_values.get(column.name):
            return f"VARCHAR({max(map(len, values))})"
        if dtype == StringType():
            # CLOB is Derby's only unbounded string type, and it cannot be indexed.
            return "CLOB" if is_derby else "TEXT"
        if is_derby and isinstance(dtype, DecimalType):
            dtype = DecimalType(min(dtype.precision, _DERBY_MAX_PRECISION), dtype.scale)
        return dtype.simpleString().upper()

    def _stored_columns(self, spark: SparkSession) -> dict[str, StructField]:
        df = self._reader(spark).option("dbtable", self.name).load()
        return {column.name.lower(): column for column in df.schema}

    def _stored_key(self, spark: SparkSession) -> str:
        columns = self._stored_columns(spark)
        return columns[self.key if self.key in columns else GENERATED_KEY].name

    def _typed(self, df: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema)
        return df.select(
            *[F.col(c.name).cast(c.dataType).alias(c.name) for c in columns]
        )

    def _options(self, spark: SparkSession) -> dict[str, str]:
        return get_conf_by_prefix(spark, _PROPERTY_PREFIX) | {"url": self.url}

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").option("fetchsize", _JDBC_BATCH_SIZE)
        return reader.options(**self._options(spark))

    def _read_between(
        self, spark: SparkSession, min_key: int, max_key: int
    ) -> DataFrame:
        key = self._stored_key(spark)
        reader = self._reader(spark).options(
            dbtable=self.name,
            partitionColumn=key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=max(1, min(self.max_connections, max_key - min_key)),
        )
        df = reader.load().withColumnRenamed(key, self.key)
        return self._typed(df.filter(F.col(self.key).between(min_key, max_key)))

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a raw JDBC connection, since Spark's writer cannot declare keys or constraints."""
        jvm = spark.sparkContext._jvm
        options = self._options(spark)
        if "driver" in options:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(options["driver"])
        properties = jvm.java.util.Properties()
        properties.putAll(options)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection
