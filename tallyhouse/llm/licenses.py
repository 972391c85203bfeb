"""Detect short license notices in text using fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
A single Aho-Corasick pass finds all seeds, and only the words around each hit are verified with
the ``regex`` library's bounded-error matching.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.batches import slice_text_batches
from tallyhouse.llm.frames import (
    quoted_col,
    repartition_small_input,
    text_or_empty,
    column_type,
)

# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_CHARS_PER_EDIT = 8
_MAX_EDITS = 3

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "phrase": pa.string(),
            "edits": pa.int32(),
            "first_word": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def split_normalized_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A phrase identifying a license. ``max_edits`` defaults to one per 8 characters, up to 3."""

    phrase: str
    label: str
    max_edits: int | None = None

    def __post_init__(self) -> None:
        phrase = b" ".join(split_normalized_words(self.phrase)).decode()
        object.__setattr__(self, "phrase", phrase)
        if self.max_edits is None:
            object.__setattr__(
                self, "max_edits", min(len(phrase) // _CHARS_PER_EDIT, _MAX_EDITS)
            )
        if not 0 <= self.max_edits < len(phrase):
            raise ValueError(
                f"{self.label}: the phrase must be longer than its number of edits"
            )

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` seeds and return ``(offset, seed)`` pairs."""
        num_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)]
        return [(start, self.phrase[start:stop]) for start, stop in pairwise(offsets)]


# The four most common license families. NOTICES adds other names and distinctive phrases.
COMMON_NOTICES = (
    Notice("gnu general public license", "gpl"),
    Notice("apache license", "apache"),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit"),
)
NOTICES = (
    *COMMON_NOTICES,
    Notice("gnu lesser general public license", "lgpl"),
    Notice("gnu affero general public license", "agpl"),
    Notice("gnu free documentation license", "gfdl"),
    Notice("mozilla public license", "mpl"),
    Notice("eclipse public license", "epl"),
    Notice("bsd license", "bsd"),
    Notice("redistribution and use in source and binary forms", "bsd"),
    Notice("permission is hereby granted free of charge", "mit"),
    Notice("creative commons attribution", "cc-by"),
    Notice("cc by nc", "cc-by-nc", max_edits=0),
    Notice("cc by nd", "cc-by-nd", max_edits=0),
    Notice("cc by sa", "cc-by-sa", max_edits=0),
    Notice("released into the public domain", "public-domain"),
    Notice("all rights reserved", "all-rights-reserved"),
)


def find_notices(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``n_words`` and license notice ``matches`` for each row.

    Matching ignores ASCII case and punctuation and covers whole words only. Each match contains
    the notice's ``label`` and ``phrase``, the number of ``edits``, the zero-based ``first_word``
    index, and ``start`` and ``end`` offsets in code points of the original text. When matches of
    the same notice overlap, those with the fewest edits are kept. Matches are sorted by position.

    Null and empty texts have no words or matches. Long texts are not truncated, and duplicate rows
    are reported separately.
    """
    if not notices:
        raise ValueError("there are no notices to look for")
    texts = repartition_small_input(docs).select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    matches_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    schema = (
        f"doc_id {column_type(texts, 'doc_id')}, n_words long, matches {matches_type}"
    )
    return texts.mapInArrow(partial(_scan_batches, tuple(notices)), schema)


def _scan_batches(
    notices: Sequence[Notice], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = NoticeScanner(notices)
    for batch in slice_text_batches(batches):
        n_words, matches = zip(*map(scanner.scan, batch["text"].to_pylist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "matches": pa.array(matches, _MATCHES_TYPE),
            }
        )


class NoticeScanner:
    """Matches notices using a seed automaton and fuzzy patterns, built once per task."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._patterns = {
            notice: regex.compile(
                f"(?:{regex.escape(notice.phrase)}){{e<={notice.max_edits}}}",
                regex.BESTMATCH,
            )
            for notice in notices
        }
        self._seeds = ahocorasick.Automaton()
        for notice in self._patterns:
            for offset, seed in notice.seeds():
                seed_end = offset + len(seed) - 1
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, seed_end)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for ``text``."""
        words = split_normalized_words(text)
        line = b" ".join([b"", *words, b""]).decode()
        anchors = {
            (notice, end - seed_end)
            for end, hits in self._seeds.iter(line)
            for notice, seed_end in hits
        }
        spans_by_notice: dict[Notice, set] = {}
        for notice, anchor in anchors:
            if verified_spans := self._verify(notice, line, anchor):
                spans_by_notice.setdefault(notice, set()).update(verified_spans)
        if not spans_by_notice:
            return len(words), []
        space_offsets = np.flatnonzero(_code_points(line) == ord(" "))
        word_starts, word_ends = _word_spans(text)
        matches = []
        for notice, spans in spans_by_notice.items():
            for start, stop, edits in _select_best_spans(spans):
                first_word, end_word = np.searchsorted(
                    space_offsets, [start - 1, stop]
                ).tolist()
                span = int(word_starts[first_word]), int(word_ends[end_word - 1])
                matches.append((notice.label, notice.phrase, edits, first_word, *span))
        return len(words), sorted(matches, key=lambda match: (match[3:], match))

    def _verify(
        self, notice: Notice, line: str, anchor: int
    ) -> list[tuple[int, int, int]]:
        """Return whole-word spans that start near ``anchor`` and match within ``max_edits``."""
        spans = []
        for space_pos in _find_nearby_spaces(line, anchor - 1, notice.max_edits):
            for stop in _find_nearby_spaces(
                line, space_pos + 1 + len(notice.phrase), notice.max_edits
            ):
                if match := self._patterns[notice].fullmatch(
                    line[space_pos + 1 : stop]
                ):
                    spans.append((space_pos + 1, stop, sum(match.fuzzy_counts)))
        return spans


def _find_nearby_spaces(line: str, position: int, max_distance: int) -> list[int]:
    search_range = range(
        max(position - max_distance, 0), min(position + max_distance + 1, len(line))
    )
    return [i for i in search_range if line[i] == " "]


def _select_best_spans(spans: set[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Return the spans that do not overlap a span with fewer edits."""
    sorted_spans = sorted(spans)
    discarded = set()
    for i, span in enumerate(sorted_spans):
        for other in map(sorted_spans.__getitem__, range(i + 1, len(sorted_spans))):
            if other[0] >= span[1]:
                break
            if other[2] != span[2]:
                discarded.add(span if span[2] > other[2] else other)
    return [span for span in sorted_spans if span not in discarded]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = _code_points(
        text.encode().translate(_NORMALIZATION_TABLE).decode()
    ) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
