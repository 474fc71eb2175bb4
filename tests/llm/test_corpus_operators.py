"""The corpus operators against brute-force versions and exact round trips, on small made-up rows."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harbourline.llm import (
    context_mixing, decontamination, language_id, mixing, personal_data, resharding, simhash_links, text_divergence, url_trust, warc_archive,
)

DOCS = "doc_id long, text string, lang string, source string, extra string"


def made_up_docs(spark, n=120):
    """Invented prose with copies, a null and an empty text, a repeated row and a null id."""
    pick = random.Random(7)
    words = {"en": "the of and river stone light water field".split(), "de": "der und die wasser stein licht feld fluss".split()}
    rows = []
    for k in range(n):
        lang = "de" if k % 3 == 0 else "en"
        rows.append((k, " ".join(pick.choice(words[lang]) + pick.choice(["", "", "s", "x"]) for _ in range(pick.randint(5, 90))), lang, f"s{k % 3}", "x"))
    rows += [(n, rows[5][1], "en", "s1", "x"), (n + 1, None, None, None, None), (n + 2, "", "en", "s0", ""), rows[7], (None, rows[9][1], "de", None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_mix_reaches_targets(spark):
    rows = made_up_docs(spark).withColumn("size", F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long"))
    plan = mixing.plan_mix(rows, "doc_id", "source", F.col("size"), [1.0, 2.0, 3.0])
    found = mixing.apply_mix(rows, plan, "doc_id", "source", F.col("size")).collect()
    assert len(found) == rows.count() and max(r["copies"] for r in found) <= 3
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], abs=60)


def test_targets_share_out_what_full_sources_leave():
    assert mixing.share_targets({"a": 10, "b": 990}, [3.0, 1.0], 3) == {"a": 30.0, "b": 970.0}


def test_edited_benchmark_copy_is_found(spark):
    item = "seven grey herons cross the frozen lake at dawn while nobody in the village is awake to see them"
    edited = item.replace("grey", "white").replace("nobody in", "no one within")
    docs = spark.createDataFrame([(1, f"Some words before. {item.upper()}! And after."), (2, f"intro {edited} end"), (3, "nobody in the village"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {r["id"]: r for r in decontamination.find_contamination(docs, items).collect()}
    assert set(found) == {1, 2} and list(found[1]["item_ids"]) == [8, 9]
    assert found[1]["score"] == 1.0 and 0.6 <= found[2]["score"] < 1.0


def test_copy_without_its_first_words_is_found_at_the_start(spark):
    item = "seven grey herons cross the frozen lake at dawn while nobody in the village is awake to see them"
    docs = spark.createDataFrame([(k, " ".join(item.split()[k:])) for k in (1, 2, 5)], "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(8, item)], "item_id long, text string")).collect()
    assert {r["id"]: round(r["score"] * 19) for r in found} == {1: 18, 2: 17, 5: 14}


def test_copies_are_found_whatever_their_edits_leave(spark):
    item = "seven grey herons cross the frozen lake at dawn while nobody in the village is awake to see them"
    words = item.split()
    changed = " ".join(w if k % 4 != 3 else "changed" for k, w in enumerate(words))
    spread = " ".join(w + " so" * (k % 2) for k, w in enumerate(words))
    docs = spark.createDataFrame([(1, item)] + [(k, f"intro {changed} end") for k in range(2, 9)] + [(9, spread), (10, "It was too short, they said."), (11, "too very short")], "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (9, "Too short"), (10, "?!")], "item_id long, text string")
    found = {(r["id"], *r["item_ids"]): r for r in decontamination.find_contamination(docs, items).collect()}
    assert set(found) == {(k, 8) for k in range(1, 10)} | {(10, 9)}
    assert (found[10, 9]["start_word"], found[10, 9]["end_word"]) == (2, 4)


def test_urls_follow_the_longest_rule_and_then_trust(spark):
    pages = spark.createDataFrame([
        (1, "http://a.good.org/en/x?q", '<a href="https://friend.com/">'), (2, "http://Friend.com/p", ""), (3, "https://bad.net/x", None),
        (4, "https://fan.info/", '<a href="http://bad.net/y">'), (5, None, None), (6, "no scheme", "")], "page_id long, url string, html string")
    rules = spark.createDataFrame([("org/", "block"), ("good.org/en/", "allow"), ("net/", "block")], "rule string, verdict string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_trust.judge_urls(pages, rules).collect()}
    assert got == {1: ("a.good.org", "good.org/en/", "allow"), 2: ("friend.com", None, "allow"), 3: ("bad.net", "net/", "block"),
                   4: ("fan.info", None, "block"), 5: ("", None, "allow"), 6: ("", None, "allow")}


def test_one_blocked_path_does_not_condemn_a_site(spark):
    urls = [f"http://{host}.shop.com/{'de' if host == 'a' and k == 0 else 'en'}/{k}" for host in "ab" for k in range(10)]
    urls += [f"http://spam.info/{'x' if k else 'y'}/{k}" for k in range(10)]
    pages = spark.createDataFrame([(k, url, "") for k, url in enumerate(urls)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("shop.com/de/", "block"), ("spam.info/x/", "block")], "rule string, verdict string")
    blocked = {r["page_id"] for r in url_trust.judge_urls(pages, rules).collect() if r["verdict"] == "block"}
    assert blocked == {0, *range(20, 30)}


def test_personal_data_spans():
    # Addresses and numbers are made up for the test.
    text = "Mail a.b@x-y.example.com, call +1 (202) 555-0147; ip 10.0.0.255 not 300.1.1.1; card 4111 1111 1111 1111, IBAN: DE00123456"
    found = [(text[a:b], kind) for a, b, kind in personal_data.find_spans(text)]
    assert found == [("a.b@x-y.example.com", "email"), ("+1 (202) 555-0147", "phone"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("DE00123456", "account")]
    assert personal_data.find_spans(None) == [] == personal_data.find_spans("nothing at all @ + here")


@pytest.mark.parametrize("text, value", [
    # Made-up account numbers; the first is the usual example of a valid one.
    ("IBAN: DE89 3704 0044 0532 0130 00, thanks", "DE89 3704 0044 0532 0130 00"),
    ("IBAN DE89370400440532013000", "DE89370400440532013000"),
    ("pay to iban GB82 WEST 1234 5698 7654 32 today", "GB82 WEST 1234 5698 7654 32"),
    ("my passport AB123456.", "AB123456"),
    ("SSN 078-05-1120", "078-05-1120"),
    ("ssn: 078-05-1120", "078-05-1120"),
    ("bic COBADEFFXXX", "COBADEFFXXX"),
])
def test_each_cue_has_its_own_form(text, value):
    assert [text[a:b] for a, b, kind in personal_data.find_spans(text) if kind == "account"] == [value]


def test_wrong_check_digits_and_plain_words_are_no_accounts():
    for text in ("IBAN DE88 3704 0044 0532 0130 00", "the passport office opens", "swift answers", "passport renewal 2021", "iban numbers are long"):
        assert personal_data.find_spans(text) == []


def test_archive_gives_records_back(spark, tmp_path):
    rows = [(3, "http://x/\r\ny", bytearray(b"same")), (1, None, bytearray(b"same")), (2, "http://z", None), (None, "http://w", bytearray("ü".encode()))]
    warc_archive.write_archive(spark.createDataFrame(rows, "record_id long, url string, payload binary"), f"{tmp_path}/a")
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 3
    index = {r["record_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc_archive.read_index(spark, f"{tmp_path}/a").collect()}
    assert index == {3: (4, "revisit", "1"), 1: (4, "response", None), 2: (0, "response", None), None: (2, "response", None)}
    records = {r["record_id"]: bytes(r["record"]) for r in warc_archive.read_records(spark, f"{tmp_path}/a").collect()}
    assert records[3].startswith(b"WARC/1.1\r\n") and records[3].endswith(b"\r\n\r\nsame\r\n\r\n")


def test_archive_headers_are_complete_and_records_have_names_of_their_own(spark, tmp_path):
    rows = [(5, "http://a", bytearray(b"x"))] * 3 + [(None, "http://b", bytearray(b"x")), (None, "http://c", bytearray(b"y")), (5, "http://a", None)]
    warc_archive.write_archive(spark.createDataFrame(rows, "record_id long, url string, payload binary"), f"{tmp_path}/a")
    headers = []
    for r in warc_archive.read_records(spark, f"{tmp_path}/a").collect():
        lines = bytes(r["record"]).split(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
        headers.append(dict(line.split(": ", 1) for line in lines))
    assert len({h["WARC-Record-ID"] for h in headers}) == len(rows)
    written = [datetime.datetime.strptime(h["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ") for h in headers]
    assert max(abs((datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None) - w).total_seconds()) for w in written) < 600
    revisits = [h for h in headers if h["WARC-Type"] == "revisit"]
    assert len(revisits) == 3 and all(h["WARC-Profile"].endswith("/revisit/identical-payload-digest") for h in revisits)
    assert {h["WARC-Refers-To"] for h in revisits} == {h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response" and h["Content-Length"] == "1"} - {
        h["WARC-Record-ID"] for h in headers if h["WARC-Target-URI"] == "http://c"}


def test_signs_are_no_letters(spark):
    model = language_id.fit_language_model(made_up_docs(spark))
    assert [model.predict(t)[0] for t in ("½ ² ①", "12 _ 3", "", None)] == ["und"] * 4
    assert model.predict("² river")[0] == "en"


def test_language_of_held_out_text(spark):
    docs = made_up_docs(spark)
    model = language_id.fit_language_model(docs.filter("doc_id % 2 = 0"))
    found = language_id.identify_language(docs, model).filter("doc_id % 2 = 1").collect()
    known = [r for r in found if r["lang"]]
    assert sum(r["lang"] == r["lang_pred"] for r in known) >= 0.95 * len(known)
    assert {r["lang_pred"] for r in found if not r["text"]} == {"und"}


def test_word_probabilities_add_up_and_scores_are_complete(spark):
    docs = made_up_docs(spark).withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False)))
    found = context_mixing.score_documents(docs).collect()
    assert len(found) == docs.count() and all(r["score"] < 0 for r in found)
    assert [r["n_tokens"] for r in found if r["id"] == 121] == [1]


def test_known_words_score_by_the_words_before_them(spark):
    # Made-up texts in which colours and animals take turns; the last two have the same words, once out of turn.
    pick = random.Random(5)
    turns = [" ".join(f"{pick.choice(['red', 'blue', 'green'])} {pick.choice(['fox', 'owl', 'hare'])}" for _ in range(40)) for _ in range(60)]
    words = turns.pop().split()
    rows = [(k, text, False) for k, text in enumerate(turns)] + [(100, " ".join(words), True), (101, " ".join(words[::2] + words[1::2]), True)]
    found = {r["id"]: r for r in context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert found[100]["base_score"] == pytest.approx(found[101]["base_score"]) and found[100]["score"] > found[101]["score"] + 10


def test_one_pass_counts_every_step_and_learns_weights(monkeypatch):
    monkeypatch.setattr(context_mixing, "STEPS_AT_ONCE", 5000)
    pick = random.Random(4)
    texts = [[pick.choice([b"red", b"blue", b"green", b"fox"]) for _ in range(50)] for _ in range(80)]
    stretches = list(context_mixing.stretches(texts))
    pairs = sum(np.bincount(context_mixing.pair_bytes(s), minlength=1 << 16) for s in stretches)
    paths = context_mixing.Paths(pairs, 16)
    learner = context_mixing.Learner(paths)
    for stretch in stretches:
        learner.learn(context_mixing.code(stretch, 16))
    learner.count()
    assert (learner.counts.sum(axis=1) == pairs @ paths.lengths).all() and not np.allclose(learner.weights, context_mixing.equal_weights())
    costs = context_mixing.cell_costs(learner.weights)
    assert np.allclose(10.0 ** costs[0::2] + 10.0 ** costs[1::2], 1, atol=1e-5)
    # Cutting a stretch within words changes no score.
    whole = context_mixing.score_texts(texts, paths, learner.tables, costs)
    monkeypatch.setattr(context_mixing, "BYTES_AT_ONCE", 7)
    assert np.allclose(context_mixing.score_texts(texts, paths, learner.tables, costs), whole, atol=1e-3)


def test_long_text_is_cut_between_words_and_ends_once(monkeypatch):
    monkeypatch.setattr(context_mixing, "WORDS_AT_ONCE", 2)
    assert [b"".join(s) for s in context_mixing.stretches([[b"a", b"b", b"c", b"d"], [], [b"e"]])] == [b"a b c d \n\ne \n"]


def test_repeated_windows_and_odd_texts(spark):
    assert text_divergence.repeated_words(b"a b c d e x a b c d e".split()) == 10
    docs = made_up_docs(spark)
    found = text_divergence.judge_quality(docs, text_divergence.build_references(docs)).collect()
    assert len(found) == docs.count() and all(r["typical"] for r in found if r["n_words"] == 0)


def test_long_text_of_made_up_words_is_not_typical(spark):
    # Invented languages in which common words make up two fifths of each text, and a text without any of them.
    pick = random.Random(3)
    rows = [(k, " ".join(f"{lang}{pick.randrange(100)}" if pick.random() < 0.4 else f"{lang}rare{pick.randrange(9000)}" for _ in range(300)), lang)
            for k, lang in enumerate(["en", "de"] * 100)]
    rows.append((200, " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(300)), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("text", F.translate("text", "0123456789", "klmnopqrst"))
    found = {r["id"]: r["typical"] for r in text_divergence.judge_quality(docs, text_divergence.build_references(docs)).collect()}
    assert not found.pop(200) and sum(found.values()) >= 0.97 * len(found)


def test_cheapest_flow_moves_only_the_surplus():
    flow = resharding.minimum_cost_flow([10, 2, 0], [4, 4, 4])
    assert sum(v for (a, b), v in flow.items() if a != b) == 6 and sum(flow.values()) == 12


def test_resharding_levels_bytes_and_splits_a_large_group(spark):
    rows = spark.range(600).select(
        F.lit(0).alias("old_shard"), F.when(F.col("id") < 300, 1).otherwise(F.col("id")).alias("group_hash"), F.xxhash64("id").alias("row_hash"), F.lit(10).cast("long").alias("size"), "id")
    plan = resharding.plan_reshard(spark, rows, 4)
    placed = resharding.with_slot(resharding.apply_reshard(rows, plan), "id").collect()
    for shard in range(4):
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(150))


def test_resharding_keeps_small_groups_together(spark):
    """Long copies need not be cut apart, though each group is larger than most."""
    group = F.when(F.col("id") < 30, F.floor(F.col("id") / 3)).otherwise(F.col("id"))
    rows = spark.range(6000).select(
        F.pmod(F.hash(group), F.lit(4)).alias("old_shard"), group.alias("group_hash"), F.xxhash64("id").alias("row_hash"),
        F.when(F.col("id") < 30, 60).otherwise(10).cast("long").alias("size"), "id")
    placed = resharding.apply_reshard(rows, resharding.plan_reshard(spark, rows, 4))
    assert placed.groupBy("group_hash").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count() == 0
    sizes = [r["size"] for r in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert max(sizes) - min(sizes) <= 200


def test_near_duplicates_match_brute_force(spark):
    docs = made_up_docs(spark)
    found = simhash_links.near_duplicates(docs).collect()
    prints = [(r["id"], r["fingerprint"] & (2**64 - 1), r["component_id"]) for r in found]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    for k, (_, _, component) in enumerate(prints):
        assert component == min((prints[j][0] for j in range(len(prints)) if group[j] == group[k] and prints[j][0] is not None), default=None)


def test_shards_of_the_search_tree_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_links, "SHARD_ROWS", 16)
    pick = random.Random(3)
    base = [pick.getrandbits(64) for _ in range(150)]
    values = base + [v ^ sum(1 << b for b in pick.sample(range(64), 4)) for v in base]
    rows = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    links = simhash_links.fingerprint_links(rows, 4).distinct().collect()
    assert len({frozenset((r["a"], r["b"])) for r in links}) == 150


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash_links.near_duplicates(empty).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert context_mixing.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0
    assert language_id.identify_language(empty, language_id.fit_language_model(empty)).count() == 0
    assert text_divergence.judge_quality(empty, text_divergence.build_references(empty)).count() == 0
    sized = empty.withColumn("size", F.lit(1).cast("long"))
    assert mixing.apply_mix(sized, mixing.plan_mix(sized, "doc_id", "source", F.col("size"), [1.0]), "doc_id", "source", F.col("size")).count() == 0
