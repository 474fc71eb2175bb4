"""Near-duplicates by shared shingles against a comparison of every two documents, on made-up texts."""

import random

import pytest

from harbourline.llm import jaccard_join
from harbourline.llm.jaccard_join import similar_sets


def by_every_pair(rows, size=5, percent=80):
    """``n_shingles, component_id`` of each ``id, text`` row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    found = []
    for k, (own, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[k] and rows[j][0] is not None]
        found.append((own, len(sets[k]), min(ids) if sets[k] and ids else own))
    return found


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return words


def made_up_texts(pick):
    """Texts of all lengths with edited copies, passages that many share, repeated rows, nulls and odd spaces."""
    word = lambda: f"w{pick.randrange(4000)}"
    shared = [word() for _ in range(45)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "a b c d e", "a b c d e f"]
    for length in (*range(3, 34), 60, 61, 90, 150):
        base = [word() for _ in range(length)]
        texts += [" ".join(base)] + [" ".join(edited(pick, base, pick.choice([0, 1, 1, 2, 4]))) for _ in range(4)]
        texts += [" ".join(base[1:]), " ".join([*base, word(), word()])]
    for k in range(30):
        texts.append(" ".join([*shared, *(word() for _ in range(pick.randrange(0, 25)))]))
    texts.append(" ".join(word() for _ in range(60_000)))
    rows = list(enumerate(texts))
    return [*rows, rows[20], rows[20], (None, texts[30]), (None, "only here without an id"), (7, "another text under a used id")]


@pytest.mark.parametrize("boundary", [3, 9, 16])
def test_components_equal_every_pair(spark, monkeypatch, boundary):
    """Whatever sizes count as small."""
    monkeypatch.setattr(jaccard_join, "largest_small", lambda described, percent: boundary)
    rows = made_up_texts(random.Random(boundary))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = [tuple(r) for r in similar_sets(docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1], r[2] is None, r[2] or 0)
    assert sorted(found, key=order) == sorted(by_every_pair(rows), key=order)


def test_table_without_rows(spark):
    assert similar_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
