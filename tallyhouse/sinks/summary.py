"""A per-key aggregate that is updated incrementally instead of rewritten for every batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sinks.store import CommitMetadata
from tallyhouse.sinks.warehouse import ParquetTable


class SummaryTable:
    """A table of partial aggregates that are merged on read.

    ``combine`` reduces its input to one row per key, with the same columns. It must be associative
    and commutative, like a sum or a maximum. The cost of adding a batch then depends only on its
    size, and late-arriving rows need no special handling. Once there are ``max_parts`` partial
    aggregates they are compacted into one, which bounds the cost of reads.
    """

    def __init__(
        self,
        table: ParquetTable,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ) -> None:
        self.table = table
        self._combine = combine
        self._max_parts = max_parts

    def add(self, batch_df: DataFrame, note: CommitMetadata | None = None) -> None:
        if len(self.table.latest().paths) < self._max_parts:
            self.table.append(self._combine(batch_df), note)
        else:
            self.table.replace(
                self._combine(self.table.read().unionByName(batch_df)), note
            )

    def read(self) -> DataFrame:
        version = self.table.latest()
        partials_df = self.table.read(version)
        return self._combine(partials_df) if len(version.paths) > 1 else partials_df
