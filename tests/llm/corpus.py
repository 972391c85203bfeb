"""Small synthetic corpora and brute-force helpers for testing the corpus operators."""

import random
from itertools import combinations, product

import pyarrow as pa

from tests.support.rows import create_df

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er in ol um".split()
WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
FUNCTION_WORDS = "the of and to in a is it".split()

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "digest winner rank document row copies lines staying survivors removed score size text_hash "
    "fingerprint shard page site node family Count a.b"
).split()


def generate_sentence(rng, num_words=12):
    words = [
        rng.choice(FUNCTION_WORDS if rng.random() < 0.35 else WORDS)
        for _ in range(num_words)
    ]
    return " ".join(words).capitalize() + "."


def generate_prose(rng, num_sentences=8):
    return " ".join(
        generate_sentence(rng, rng.randint(6, 16)) for _ in range(num_sentences)
    )


def create_documents_df(spark, texts, ids=None, **extra_columns):
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return create_df(spark, **columns, **extra_columns).repartition(3)


def edge_case_rows():
    """Return (ID, text) pairs with nulls, blanks, a very long text, and duplicate rows and IDs."""
    rng = random.Random(1)
    duplicate_text = generate_prose(rng)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, generate_prose(rng)),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, generate_prose(rng)),
        (6, generate_prose(rng, 3000)),
        (7, "Ünï 𝒄ode 漢字\x00 <|endoftext|>  x"),
    ]


def create_edge_case_documents_df(spark):
    """Build a DataFrame of :func:`edge_case_rows` with nullable sources and conflicting columns."""
    ids, texts = zip(*edge_case_rows())
    sources = [None if doc_id in (2, 7) else f"s{(doc_id or 0) % 2}" for doc_id in ids]
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, ["own"] * len(ids))
    return create_documents_df(spark, texts, ids, source=sources, **conflicting_columns)


def find_connected_components(items, is_linked):
    """Return the smallest index in each item's connected component."""
    roots = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if roots[a] != roots[b] and is_linked(items[a], items[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots
