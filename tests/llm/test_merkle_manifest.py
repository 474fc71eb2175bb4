"""The manifest against trees built in plain Python, on small made-up tables."""

import random
from hashlib import sha256

import numpy as np
import pytest

from harbourline.llm.merkle_manifest import address, check_rows

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return H(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes):
    """The root, and for every leaf its neighbours with their sides."""
    ways, level, own = [[] for _ in nodes], nodes, list(range(len(nodes)))
    while len(level) > 1:
        for k, at in enumerate(own):
            if at ^ 1 < len(level):
                ways[k].append((at % 2, level[at ^ 1]))
            else:
                ways[k].append((None, ""))
        level = [H(*level[k:k + 2]) for k in range(0, len(level), 2)]
        own = [at // 2 for at in own]
    return level[0], ways


def expected(rows):
    runs = {}
    for number, text, lang, got in rows:
        runs.setdefault(lang, []).append((number is not None, number or 0, leaf(number, text, lang), leaf(number, got, lang)))
    names = sorted(runs, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([r[2] for r in sorted(runs[n])]) for n in names]
    root, upper = tree([t[0] for t in trees])
    found = []
    for name, (subroot, ways), above in zip(names, trees, upper):
        for (has_id, number, own, got), way in zip(sorted(runs[name]), ways):
            folded = got
            for side, other in way + above:
                folded = H(other, folded) if side else H(folded, other)
            found.append((number if has_id else None, own, subroot, root, H(*[s for _, s in way + above]), folded, folded == root))
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_manifest_equals_plain_tree(spark, block_levels):
    """Whatever the size of a block: the whole tree in one, or many blocks over one another."""
    pick = random.Random(3)
    rows = [(k, f"text {k} ä€", pick.choice(["en", "de", "de", "é", "Z"]), f"text {k} ä€") for k in range(45)]
    rows += [(None, "no id", "en", "no id"), (50, None, None, None), (51, "", None, "changed"), (52, None, "lone", "changed")]
    rows += [rows[3], rows[3], (3, "another row of an id", rows[3][2], "changed")]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, got string").repartition(4)
    found = [tuple(r) for r in check_rows(table, "doc_id", "lang", ["doc_id", "text", "lang"], {"text": "got"}, block_levels).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=order) == sorted(expected(rows), key=order)
    assert sum(not r[-1] for r in found) == 3


def test_addresses_fill_the_block():
    for levels in range(1, 11):
        places = np.concatenate([address(depth, np.arange(1 << depth), levels) for depth in range(levels)])
        assert sorted(places) == list(range((1 << levels) - 1))
    # Four levels: the upper two first, then each of the four lower trees.
    assert address(3, np.arange(8), 4).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


def test_tables_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    own = leaf(1, "a", "en")
    assert [tuple(r) for r in check_rows(one, "doc_id", "lang", ["doc_id", "text", "lang"]).collect()] == [(1, own, own, own, H(), own, True)]
    assert check_rows(one.limit(0), "doc_id", "lang", ["doc_id", "text", "lang"]).collect() == []
