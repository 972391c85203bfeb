"""Interfaces that a sink must implement to be used as a load target."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# JSON metadata that a writer commits with a change, such as the run that produced it.
CommitMetadata = Mapping[str, Any]


class ChangeRejectedError(Exception):
    """A change violated the table's column types or constraints and was rolled back."""


class Table(Protocol):
    """A table that commits each change atomically, together with its commit metadata."""

    def schema(self) -> StructType | None:
        """Return the table's schema, or None if the table does not exist."""

    def read(self) -> DataFrame: ...

    def count(self) -> int: ...

    def notes(self) -> Iterator[CommitMetadata]:
        """Return the metadata of past commits, newest first."""

    def replace(self, rows: DataFrame, note: CommitMetadata | None = None) -> None: ...

    def reload(
        self, rows: DataFrame, build_metadata: Callable[[int], CommitMetadata]
    ) -> int:
        """Overwrite the table, computing ``rows`` only once, and return the row count.

        ``build_metadata`` receives the row count and returns the commit metadata.
        """

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        note: CommitMetadata | None = None,
    ) -> None:
        """Upsert a change set produced by :mod:`tallyhouse.operators.merge`."""


def find_commit_metadata(table: Table, **filters: object) -> CommitMetadata | None:
    """Return the table's latest commit metadata that matches all ``filters``, or None."""
    return next(
        (metadata for metadata in table.notes() if filters.items() <= metadata.items()),
        None,
    )


class Store(Protocol):
    """A collection of tables: a Parquet warehouse or a SQL database."""

    def table(self, name: str) -> Table: ...
