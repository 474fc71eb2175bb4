"""The corpus pipeline on small made-up documents: what each stage drops, keeps and leaves as it is."""

import random

import corpus_pipeline

# Names that the operators use themselves.
CLASHING = ["id", "key", "size", "shard", "copies", "target", "others", "lang_pred", "block", "whole", "n_rows"]
ITEM = "seven grey herons cross the frozen lake at dawn while nobody in the village is awake to see them"


def prose(seed, n=60):
    """Invented prose, different for each seed."""
    pick = random.Random(seed)
    syllables = "ba de fi go lu ma ne po ri su ta vo".split()
    return " ".join("".join(pick.choices(syllables, k=3)) for _ in range(n))


def write_folder(spark, path, docs, items):
    columns = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    rows = [(i, t, "xx", s, *CLASHING) for i, t, s in docs]
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def stages_until(spark, folder, last):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == before
        if name == last:
            return docs.collect()


def test_stages_drop_copies_leaks_and_texts_without_language(spark, tmp_path):
    docs = [(k, prose(k), "a") for k in range(20)]
    docs += [
        (30, prose(3), "b"), (31, prose(3), "b"),  # copies of document 3
        (4, prose(4), "a"),  # a repeated row
        (5, prose(50), "a"), (None, prose(51), None), (None, prose(52), "b"),  # one id or none, different texts
        (40, f"{prose(40)} {ITEM} {prose(41)}", "a"), (6, f"{ITEM} {prose(60)}", "a"),  # leaks, one under a clean document's id
        (41, None, "a"), (42, "", "a"), (43, "12 345 !", None),
    ]
    phrases = [(3, prose(7, 1)), (4, prose(8, 4))]  # too short to be leaks
    folder = write_folder(spark, tmp_path / "in", docs, [(1, ITEM), (2, None), *phrases])
    kept = stages_until(spark, folder, "benchmark decontamination")
    expected = [(k, prose(k)) for k in range(20)] + [(5, prose(50)), (None, prose(51)), (None, prose(52))]
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept) == sorted((k or -1, t) for k, t in expected)
    assert all([r[c] for c in CLASHING] == CLASHING for r in kept)


def test_whole_run_places_every_row_and_replaces_only_the_shard(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", [(k, prose(k), "ab"[k % 2]) for k in range(60)], [(1, ITEM)])
    placed = corpus_pipeline.run(spark, folder).collect()
    assert placed and all(0 <= r["shard"] < 16 and r["size"] == "size" and r["text"] == prose(r["doc_id"]) for r in placed)


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
