"""SQL database tables, loaded atomically over JDBC.

Spark commits each partition of a JDBC write separately, so loads never write to the target table
directly. Executors populate staging tables in parallel, and one transaction then applies them with
set-based statements. No rows pass through the driver, which runs that transaction.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.files import Folder
from tallyhouse.functions.sql_text import quoted
from tallyhouse.operators.merge import IS_INSERT, IS_UPDATE, get_inserts, get_updates
from tallyhouse.scratch import ScratchDir, is_local
from tallyhouse.sinks.dialects import columns_of, dialect_of, identifier
from tallyhouse.sinks.store import ChangeRejectedError, CommitMetadata

logger = logging.getLogger(__name__)

PAGE_ROWS = 1000
SETTINGS_PREFIX = "spark.tallyhouse.database."

# A SQL string, or a tuple of a SQL string followed by its string bind parameters.
Statement = str | tuple[str, ...]

_MAX_ATTEMPTS = 3
# The SQLSTATE classes "data exception" and "integrity constraint violation".
_REJECTED_SQL_STATES = ("22", "23")
# The SQLSTATEs of serialization failures, deadlocks and lock timeouts.
_ROLLBACK_SQL_STATES = ("40001", "40P01", "40XL1")


@dataclass(frozen=True)
class ConnectionSettings:
    """JDBC connection settings, including the maximum connections per read or write."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 4

    @classmethod
    def from_session(cls, spark: SparkSession) -> ConnectionSettings | None:
        """Read ``spark.tallyhouse.database.{url,user,password,connections}``, if a URL is set."""
        url, user, password, connections = (
            spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("url", "user", "password", "connections")
        )
        return (
            cls(url, user, password, int(connections or cls.connections))
            if url
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> ConnectionSettings:
        """Return settings for a new embedded Derby database. Requires a local session."""
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        folder = Folder(spark, ScratchDir(spark).path("database"))
        storage = "directory" if folder.qualified().startswith("file:") else "memory"
        # Derby would otherwise leave a derby.log in the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", null_stream_method
        )
        return cls(f"jdbc:derby:{storage}:{folder.absolute_path()};create=true")

    def credentials(self) -> dict[str, str]:
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value is not None}


class Database:
    """A SQL database. The constructor raises ``ConnectionError`` if it is unreachable.

    ``prefix`` is prepended to every table name to isolate trial tables from production tables.
    """

    def __init__(
        self, spark: SparkSession, settings: ConnectionSettings, prefix: str = ""
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.prefix = prefix
        self.dialect = dialect_of(settings.url)
        self._catalog_lock = threading.RLock()
        self._created: list[str] = []
        self._connect().close()

    def table(self, name: str) -> DatabaseTable:
        return DatabaseTable(self, name)

    def transaction(self, *statements: Statement) -> None:
        """Run the statements in one transaction, retrying on transient errors such as deadlocks."""
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                return self._run(statements)
            except Py4JJavaError as error:
                sql_state = _get_sql_state(error)
                if sql_state.startswith(_REJECTED_SQL_STATES):
                    raise ChangeRejectedError(
                        error.java_exception.getMessage()
                    ) from error
                if not (attempts_left and sql_state.startswith(_ROLLBACK_SQL_STATES)):
                    raise
                logger.warning(
                    "a transaction was rolled back with SQLSTATE %s; retrying",
                    sql_state,
                )

    def define(self, statement: str) -> None:
        """Run a DDL statement under a lock so concurrent loads cannot deadlock on the catalog."""
        with self._catalog_lock:
            self.transaction(statement)

    def create_table(self, sql_name: str, definition: str) -> None:
        self.define(f"CREATE TABLE {sql_name} ({definition})")
        self._created.append(sql_name)

    def drop_created(self, *sql_names: str) -> None:
        """Drop tables created by this instance, such as trial copies. Defaults to all of them."""
        for sql_name in sql_names or list(self._created):
            self._created.remove(sql_name)
            self.define(f"DROP TABLE {sql_name}")

    def values(self, query: str, *parameters: str) -> Iterator[str]:
        """Run a metadata query and lazily yield the values of its first column."""
        with closing(self._connect()) as connection:
            result_set = _prepare_statement(
                connection, query, *parameters
            ).executeQuery()
            while result_set.next():
                yield result_set.getString(1)

    def number(self, query: str, *parameters: str) -> int:
        (value,) = self.values(query, *parameters)
        return int(value)

    def notes_table(self) -> DatabaseTable:
        """Return the commit metadata table, creating it on first use."""
        metadata_table = self.table("tallyhouse_notes")
        with self._catalog_lock:
            if not metadata_table.exists():
                column_defs = f"table_name VARCHAR(256), entry BIGINT, note {self.dialect.text_type}"
                self.create_table(metadata_table.sql_name, column_defs)
        return metadata_table

    def _run(self, statements: Sequence[Statement]) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    sql_and_params = (
                        (statement,) if isinstance(statement, str) else statement
                    )
                    _prepare_statement(connection, *sql_and_params).executeLargeUpdate()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.settings.credentials())
        try:
            return java.sql.DriverManager.getConnection(self.settings.url, properties)
        except Py4JJavaError as error:
            # The URL may contain a password, so redact it and suppress the original exception.
            reason = str(error.java_exception.getMessage()).replace(
                self.settings.url, "its URL"
            )
            raise ConnectionError(f"cannot reach the database: {reason}") from None


class DatabaseTable:
    """A table in a :class:`Database`. Column names are exposed to Spark in lowercase.

    Columns whose names start with an underscore are internal to the database and are not read.
    """

    def __init__(self, database: Database, name: str) -> None:
        self.database = database
        self.name = name
        self.sql_name = identifier(database.prefix + name)

    def create(self, schema: StructType, unique: Sequence[str] = ()) -> None:
        """Create the table, with a unique index on rows whose ``unique`` key has no nulls."""
        extras = (
            self.database.dialect.unique_key(columns_of(schema, unique))
            if unique
            else ()
        )
        self._create(schema, extras=extras)

    def exists(self) -> bool:
        try:
            self.database.number(f"SELECT COUNT(*) FROM {self.sql_name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _get_sql_state(error) == self.database.dialect.no_such_table:
                return False
            raise
        return True

    def schema(self) -> StructType | None:
        return _select_visible_columns(self._scan()).schema if self.exists() else None

    def read(self) -> DataFrame:
        """Read the table in parallel JDBC partitions, fetching only the columns Spark needs."""
        database = self.database
        schema = self._scan().schema
        columns = columns_of(schema, schema.names)
        num_partitions = database.settings.connections
        predicates = database.dialect.slices(
            self.sql_name, columns, num_partitions, database.number
        )
        return _select_visible_columns(self._scan(predicates))

    def count(self) -> int:
        return self.database.number(f"SELECT COUNT(*) FROM {self.sql_name}")

    def notes(self) -> Iterator[CommitMetadata]:
        metadata_table_name = self.database.notes_table().sql_name
        query = f"SELECT note FROM {metadata_table_name} WHERE table_name = ? ORDER BY entry DESC"
        return map(json.loads, self.database.values(query, self.name))

    def fill(self, rows: DataFrame) -> int:
        """Bulk load ``rows`` into this table, which must be empty and unused until the load ends.

        The rows are materialized once at full parallelism; only the JDBC write is subject to the
        connection limit. Returns the row count.
        """
        if self.count():
            raise ValueError(f"table {self.name} is not empty")
        with ScratchDir(self.database.spark) as scratch:
            rows, metrics = scratch.keep_measured(rows, written="count(*)")
            self._send(rows, metrics["written"])
        return metrics["written"]

    def _send(self, rows: DataFrame, expected_count: int) -> None:
        """Write materialized rows over JDBC exactly once.

        If an executor is lost just after committing, its partition is written twice. A row count
        check detects this, in which case the table is emptied and the write is retried.
        """
        settings = self.database.settings
        options = {
            "batchsize": str(PAGE_ROWS),
            "numPartitions": str(settings.connections),
        }
        for _ in range(_MAX_ATTEMPTS):
            rows.write.jdbc(
                settings.url, self.sql_name, "append", settings.credentials() | options
            )
            if (actual_count := self.count()) == expected_count:
                return
            logger.warning(
                "%s: %d rows arrived instead of %d",
                self.name,
                actual_count,
                expected_count,
            )
            self.database.transaction(self._empty_statement())
        raise RuntimeError(f"table {self.name} could not be filled exactly once")

    def replace(self, rows: DataFrame, note: CommitMetadata | None = None) -> None:
        self.reload(rows, lambda _: note)

    def reload(
        self, rows: DataFrame, build_metadata: Callable[[int], CommitMetadata | None]
    ) -> int:
        """Overwrite all rows in one transaction, preserving the table definition."""
        rows = rows.withColumnsRenamed(self._spellings())
        with self._staged(rows.schema) as staging_table:
            row_count = staging_table.fill(rows)
            insert_sql = self._insert_statement(staging_table, rows.columns)
            self._commit(
                [self._empty_statement(), insert_sql], build_metadata(row_count)
            )
        return row_count

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        note: CommitMetadata | None = None,
    ) -> None:
        """Upsert a change set in one transaction. Omitted columns keep their value or default."""
        column_mapping = self._spellings()
        changes = changes.withColumnsRenamed(column_mapping)
        keys = [column_mapping[key.lower()] for key in keys]
        inserts = get_inserts(changes)
        updates = get_updates(changes)
        value_columns = [
            identifier(name) for name in updates.columns if name not in keys
        ]
        num_inserts, num_updates = self._checked_counts(changes, keys)
        with ExitStack() as stack:
            staging_table = stack.enter_context(self._staged(inserts.schema))
            staging_table._send(inserts, num_inserts)
            statements = [self._insert_statement(staging_table, inserts.columns)]
            if value_columns:
                staging_table = stack.enter_context(self._staged(updates.schema, keys))
                staging_table._send(updates, num_updates)
                dialect = self.database.dialect
                key_columns = columns_of(updates.schema, keys)
                self.database.define(
                    dialect.prepare_updates(staging_table.sql_name, key_columns)
                )
                update_sql = dialect.update(
                    self.sql_name, staging_table.sql_name, key_columns, value_columns
                )
                statements.append(update_sql)
            self._commit(statements, note)

    def _checked_counts(
        self, changes: DataFrame, keys: Sequence[str]
    ) -> tuple[int, int]:
        """Count inserts and updates, raising if a key is too long for the database to compare."""
        length_exprs = [
            f"max(length(encode(string({quoted(key)}), 'UTF-16LE')) div 2)"
            for key in keys
        ]
        count_exprs = (f"count_if({IS_INSERT})", f"count_if({IS_UPDATE})")
        num_inserts, num_updates, *max_lengths = changes.selectExpr(
            *count_exprs, *length_exprs
        ).first()
        limit = self.database.dialect.longest_key
        for key, length in zip(keys, max_lengths):
            if limit and length and length > limit:
                raise ChangeRejectedError(
                    f"a {key} has {length} characters, but keys can have {limit}"
                )
        return num_inserts, num_updates

    def _commit(
        self, statements: Sequence[Statement], note: CommitMetadata | None
    ) -> None:
        if note:
            metadata_table_name = self.database.notes_table().sql_name
            max_entry_sql = f"SELECT COALESCE(MAX(entry), 0) FROM {metadata_table_name} WHERE table_name = ?"
            next_entry = self.database.number(max_entry_sql, self.name) + 1
            insert_sql = (
                f"INSERT INTO {metadata_table_name} VALUES (?, {next_entry}, ?)"
            )
            statements = [*statements, (insert_sql, self.name, json.dumps(note))]
        self.database.transaction(*statements)

    @contextmanager
    def _staged(
        self, schema: StructType, keys: Sequence[str] = ()
    ) -> Iterator[DatabaseTable]:
        staging_table = self.database.table(f"staged_{uuid.uuid4().hex}")
        staging_table._create(schema, keys)
        try:
            yield staging_table
        finally:
            self.database.drop_created(staging_table.sql_name)

    def _create(
        self, schema: StructType, keys: Sequence[str] = (), extras: Sequence[str] = ()
    ) -> None:
        column_type = self.database.dialect.column_type
        column_defs = [
            f"{identifier(column.name)} {column_type(column.dataType, column.name in keys)}"
            for column in schema
        ]
        self.database.create_table(self.sql_name, ", ".join([*column_defs, *extras]))

    def _empty_statement(self) -> str:
        return f"{self.database.dialect.empty_table} {self.sql_name}"

    def _insert_statement(
        self, staging_table: DatabaseTable, column_names: Sequence[str]
    ) -> str:
        columns = ", ".join(map(identifier, column_names))
        return f"INSERT INTO {self.sql_name} ({columns}) SELECT {columns} FROM {staging_table.sql_name}"

    def _spellings(self) -> dict[str, str]:
        """Map lowercase column names to their exact names in the database."""
        return {name.lower(): name for name in self._scan().columns}

    def _scan(self, predicates: Sequence[str] | None = None) -> DataFrame:
        settings = self.database.settings
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(PAGE_ROWS),
            # Spark compares strings exactly; the database's collation may not.
            "pushDownPredicate": "false",
        }
        properties = settings.credentials() | options
        return self.database.spark.read.jdbc(
            settings.url, self.sql_name, predicates=predicates, properties=properties
        )


def _select_visible_columns(df: DataFrame) -> DataFrame:
    visible_columns = [name for name in df.columns if not name.startswith("_")]
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(name.lower())}" for name in visible_columns)
    )


def _prepare_statement(connection, sql: str, *parameters: str):
    statement = connection.prepareStatement(sql)
    for position, parameter in enumerate(parameters, start=1):
        statement.setString(position, parameter)
    return statement


def _get_sql_state(error: Py4JJavaError) -> str:
    return error.java_exception.getSQLState() or ""
