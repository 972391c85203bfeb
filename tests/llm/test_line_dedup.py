"""Test line deduplication against a brute-force pairwise comparison."""

import random
from functools import cache
from string import ascii_lowercase

import pytest

from tallyhouse.llm.frames import StepMaterializer
from tallyhouse.llm.line_dedup import LineSimilarity, dedup_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    WORDS,
    create_documents_df,
    find_connected_components,
    create_edge_case_documents_df,
    edge_case_rows,
    generate_sentence,
)
from tests.support.rows import assert_same_rows, collect_rows, collect_column


@cache
def shingles(line, size=LineSimilarity.shingle_chars):
    return {line[i : i + size] for i in range(max(len(line) - size, 0) + 1)}


def jaccard_similarity(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def apply_random_edits(rng, line, num_edits):
    words = line.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(2)
    originals = [generate_sentence(rng, 50).replace("e", "é") for _ in range(12)]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(300)
    ]
    lines += ["Yes.", " Yes. ", "No.", "", "", "\t"]
    rng.shuffle(lines)
    roots = find_connected_components(
        [line.strip(" ") for line in lines],
        lambda a, b: jaccard_similarity(a, b) >= 0.8,
    )
    keep_mask = [
        root == i or not line.strip()
        for i, (root, line) in enumerate(zip(roots, lines))
    ]
    starts = range(0, len(lines), 6)
    expected = [
        {
            "doc_id": start // 6,
            "text": "\n".join(
                lines[i] for i in range(start, start + 6) if keep_mask[i]
            ),
            "gone": keep_mask[start : start + 6].count(False),
        }
        for start in starts
    ]
    docs_df = create_documents_df(
        spark, ["\n".join(lines[start : start + 6]) for start in starts]
    )

    # Use many short LSH bands so no pair is missed and buckets mix similar and dissimilar lines.
    result_df = dedup_lines(
        docs_df, LineSimilarity(bands=16, rows=2), removed_col="gone"
    )

    assert_same_rows(result_df, expected)


def test_default_bands_find_pairs_just_above_the_threshold_and_none_below(spark):
    rng = random.Random(3)
    originals = [generate_sentence(rng, rng.randint(15, 60)) for _ in range(1500)]
    pairs = [
        (line, apply_random_edits(rng, line, len(line) // 130 + 1))
        for line in originals
    ]
    rows = collect_rows(
        dedup_lines(
            create_documents_df(spark, list(map("\n".join, pairs))), removed_col="gone"
        )
    )

    removed_above = [
        row["gone"]
        for row in rows
        if 0.8 <= jaccard_similarity(*pairs[row["doc_id"]]) < 0.85
    ]
    removed_below = [
        row["gone"] for row in rows if jaccard_similarity(*pairs[row["doc_id"]]) < 0.8
    ]
    assert len(removed_above) > 300 and sum(removed_above) >= 0.98 * len(removed_above)
    assert len(removed_below) > 300 and not any(removed_below)


def test_recall_holds_for_lines_with_fewer_shingles_than_bins(spark):
    rng = random.Random(4)
    lengths = [count + LineSimilarity.shingle_chars - 1 for count in (10, 15)]
    originals = [
        "".join(rng.choices(ascii_lowercase, k=rng.choice(lengths)))
        for _ in range(1500)
    ]
    pairs = [(line, line[: -(len(shingles(line)) // 5)]) for line in originals]
    assert {jaccard_similarity(*pair) for pair in pairs} == {0.8}

    result_df = dedup_lines(
        create_documents_df(spark, list(map("\n".join, pairs))), removed_col="gone"
    )

    assert sum(collect_column(result_df, "gone")) >= 0.97 * len(pairs)


def test_lines_of_at_least_69_chars_match_despite_changed_middle_char(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices(ascii_lowercase, k=69 + n % 10)) for n in range(500)]
    texts = [f"{line}\n{line[:35]}_{line[36:]}" for line in lines]

    result_df = dedup_lines(create_documents_df(spark, texts), removed_col="gone")

    assert sum(collect_column(result_df, "gone")) >= 0.97 * len(texts)


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark, monkeypatch):
    plans, original_write = [], StepMaterializer.write

    def record_plan_and_write(materializer, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(materializer, df)

    monkeypatch.setattr(StepMaterializer, "write", record_plan_and_write)
    docs_df = create_edge_case_documents_df(spark)

    result_df = dedup_lines(docs_df)

    assert_same_rows(result_df, collect_rows(docs_df))
    assert len(collect_rows(docs_df)) == len(edge_case_rows()) and set(
        CONFLICTING_COLUMN_NAMES
    ) < set(result_df.columns)
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "InArrow")
    )


def test_keeps_one_copy_of_boilerplate_line(spark):
    texts = [
        f"Accept our cookies to go on reading this page, visitor {n % 7}"
        for n in range(900)
    ]
    assert (
        sorted(collect_column(dedup_lines(create_documents_df(spark, texts)), "text"))
        == [""] * 899 + texts[:1]
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineSimilarity(threshold=0)
