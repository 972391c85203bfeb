"""Test license notice detection against a brute-force edit distance search over word n-grams."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import NOTICES, Notice, NoticeScanner, find_notices
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    edge_case_rows,
)
from tests.support.rows import collect_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_job_counts_exact_matches_and_labels_fuzzy_matches(spark, tmp_path):
    texts = [
        "é MIT-License; cc by CC_BY\nmit license",
        "Under the GNU Generel Publik Licence.",
        "submit licenses, cc bye, apache",
        None,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(queries.license_scan(spark, str(tmp_path)).orderBy("doc_id"))
    assert [tuple(row.values())[1:8] for row in rows] == [
        (9, 4, 1, 7, "cc-by,mit", "cc-by,mit", 1.0),
        (6, 0, None, None, "", "gpl", 1 - 3 / 26),
        (5, 0, None, None, "", "", 0.0),
        (0, 0, None, None, "", "", 0.0),
    ]
    assert rows[1]["spans"] == "gpl:10-36"


def test_seeded_search_misses_no_match_within_max_edits():
    rng = random.Random(6)
    scanner = NoticeScanner(NOTICES)
    for notice in NOTICES * 12:
        chars = list(notice.phrase)
        for _ in range(rng.randrange(notice.max_edits + 2)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "é", " "])
        words = f"see a {''.join(chars)} v 2".split()
        ngrams = [" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b)]
        candidates = [
            ngram
            for ngram in ngrams
            if abs(len(ngram) - len(notice.phrase)) <= notice.max_edits
        ]
        min_distance = min(
            (edit_distance(ngram, notice.phrase) for ngram in candidates), default=9
        )

        _, matches = scanner.scan(" ".join(words))

        actual = min(
            (match[2] for match in matches if match[1] == notice.phrase), default=None
        )
        assert actual == (
            min_distance if min_distance <= notice.max_edits else None
        ), words


def test_span_offsets_refer_to_original_text():
    text = "𝒄 漢字 (Apache--Licence), " * 3
    _, matches = NoticeScanner(NOTICES).scan(text)
    assert [text[start:end] for *_, start, end in matches] == ["Apache--Licence"] * 3


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents_df(spark).selectExpr(
        "* EXCEPT (text)", "text || ' BSD License' AS text"
    )
    match_counts = [len(row["matches"]) for row in collect_rows(find_notices(docs_df))]
    assert sorted(match_counts) == [0] + [1] * (len(edge_case_rows()) - 1)


def test_notice_phrase_must_be_longer_than_max_edits():
    with pytest.raises(ValueError, match="longer"):
        Notice("mit", "mit", max_edits=3)
