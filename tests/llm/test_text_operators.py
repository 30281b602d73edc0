"""Text operators against plain Python on small rows, odd ones included.

All texts, credentials, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (decontamination, embedding_bag, exact_duplicates, languages, near_duplicates, personal_data, pieces, quality,
                           secrets, toxicity, url_rules)
from tidewater.operators.components import connected_components
from tidewater.llm.fm_index import FMIndex
from tidewater.llm.secret_formats import Automaton
from tidewater.llm.sequence_tagger import SequenceTagger

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards box with jolly pandas near old stone bridges".split()


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    own = [sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    near = [own[0] + " end", own[0] + " End", own[1].upper(), own[1]]
    return [*own, *near, None, "", "   ", "\n", "é", "日本語 テスト", "x" * 5000, sentence(rng, 4000), "123", own[2], own[2]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns with the names that the operators use inside, full of NULLs
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, text_hash string, word int").repartition(3).cache()


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs, texts):
    for words in (1, 1 << 20):  # a filter that is full must give the same
        got = by_id(exact_duplicates.copy_groups(docs, filter_words=words))
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            same = [k for k, t in enumerate(texts) if (t or "") == (text or "")]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
            assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        kept = exact_duplicates.drop_exact_duplicates(docs, filter_words=words)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {i for i in got if got[i].kept}


def test_near_duplicates_reach_the_smallest_id(docs, texts):
    got = by_id(near_duplicates.near_duplicate_groups(docs))
    codes = [near_duplicates.simhash(t) % 2**64 for t in texts]
    reach = {i: {k for k, c in enumerate(codes) if (c ^ codes[i]).bit_count() <= 3} for i in range(len(texts))}
    for _ in texts:
        reach = {i: set().union(*(reach[k] for k in own)) for i, own in reach.items()}
    assert {i: r.component_id for i, r in got.items()} == {i: min(own) for i, own in reach.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == {min(own) for own in reach.values()}


def test_all_close_fingerprints_are_found(spark):
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(30)}
    codes |= {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for c in list(codes) for _ in range(8)}
    signed = [c - 2**64 if c >> 63 else c for c in codes]
    pairs = near_duplicates.close_pairs(spark.createDataFrame([(c,) for c in signed], "fingerprint long")).collect()
    want = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {frozenset((p.a, p.b)) for p in pairs} == want


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (2, 1)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in got} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)}
    assert not connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect()


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 4, 300)
    index = FMIndex(text)
    phrases = rng.integers(1, 5, (50, 3))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        want = [i for i in range(298) if (text[i:i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high))) == want


def test_benchmark_passages(spark, docs, texts):
    rng = random.Random(8)
    items = [(1, " ".join(texts[3].split()[:14])), (2, "Lazy DOG"), (3, None), (4, "!!"), (10, sentence(rng, 30)), (11, texts[0])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.find_contamination(docs, bench))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            parts = words(passage)
            size = min(10, len(parts))
            for at in range(len(parts) - size + 1 if size else 0):
                for start in range(len(own) - size + 1):
                    if own[start:start + size] == parts[at:at + size]:
                        hit.update(range(start, start + size))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted(found))
    clean = decontamination.remove_contamination(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    assert not decontamination.find_contamination(clean, bench).where("n_hit > 0").count()
    assert by_id(clean)[texts.index(None)].text is None
    assert not decontamination.find_contamination(docs, bench.limit(0)).where("n_hit > 0").count()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies")
def test_pieces_are_those_of_the_library(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    odd = ["".join(rng.choice("abcdeinorst eT.,'\n  019_-(){}é日😀") for _ in range(rng.randint(0, 50))) for _ in range(500)]
    odd += [" " * n + "a" * n for n in range(40)]
    got = pieces.encode(pa.array(odd), pieces.load_vocabulary(path))
    assert [list(i) for i in got] == library.encode(odd)
    encoded = pieces.encode_texts(docs, path)
    assert encoded.where("intact").count() == len(texts)
    back = by_id(pieces.decode_texts(encoded, path))
    assert {i: r.text for i, r in back.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_languages_of_mixed_texts(spark):
    english, german = "the house and the garden of the man that was there ", "der garten und das haus von dem mann der dort war "
    known = spark.createDataFrame([(english * 3, "en"), (german * 3, "de"), ("дом и сад человека", "ru"), (None, "en"), ("x", None)],
                                  "text string, lang string")
    model = languages.learn_languages(known)
    asked = [english, german, english * 2 + german, "сад", None, "12 !", "", "日本語"]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = by_id(languages.identify_languages(frame, model))
    assert [got[i].lang_pred for i in range(7)] == ["en", "de", "en", "ru", "und", "und", "und"]
    assert got[7].lang_pred in model.languages
    assert [s.split(":")[0] for s in got[2].spans] == ["en", "de"]
    assert got[4].score == 0 and 0.5 < got[2].score < 0.8
    none = languages.learn_languages(known.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(frame, none).collect()} == {"und"}


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_classifiers_find_held_out_rows(spark, docs, score):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 40) + (" rotten scoundrel" if i % 3 == 0 else " good friend"), int(i % 3 == 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    labels = frame.where("doc_id < 160").select("doc_id", "mark")
    got = by_id(score(frame, labels, label_col="mark"))
    right = sum(got[i].predicted == mark for i, _, mark in rows[160:])
    assert right >= 76
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in score(docs, labels.limit(0), label_col="mark").collect()} == {0.5}
    assert not score(frame.limit(0), labels, label_col="mark").count()


def test_secrets(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    asked = [f'a token = "{k}" here' for k in keys] + ["SECRET: short", "Api-key=abcdefghijkl apikey=abcdefghijkl", "AKIA" + "Q7" * 8,
                                                       None, "", "an extraordinarylongwordindeed", "KEY " + keys[0].upper()]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = by_id(secrets.find_secrets(frame, secrets.learn_formats(frame)))
    assert got[0].patterns == "assign:2:51,hex:11:51"
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(60, 66)] == [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert got[65].spans == got[63].spans == ""
    for row in got.values():
        assert set(row.patterns.split(",")) <= set(row.spans.split(","))


def test_a_rare_kind_of_secret_is_learned(spark):
    """One access key among more rows than a sample would read."""
    key = "AKIA" + "Q7" * 8
    frame = spark.range(0, 200_000, 1, 4).select(F.when(F.col("id") == 33_333, key).otherwise("plain text").alias("text"))
    assert list(secrets.learn_formats(frame).formats) == [secrets.KINDS.index("access")]


def test_short_and_dotted_secrets_beside_other_names():
    rng = random.Random(5)
    codes = ["".join(rng.choice("0123456789abcdef") for _ in range(12)) for _ in range(80)]
    dotted = [".".join((c[:4], c[4:8], c[8:])) for c in codes]
    model = secrets.SecretModel({0: Automaton(codes[1:40] + dotted[1:40])}, Automaton(["extraordinarily", "www.example.org"] * 20))
    for asked in (codes[0], dotted[0]):
        assert model.spans(f"sesame: {asked}. Extraordinarily so.") == ([], [(8, 0, 8 + len(asked))])
    assert model.spans(f"sesame={codes[0]}") == ([], [(7, 0, 19)])


def test_automaton_merges_a_loop():
    machine = Automaton(["a0" * n for n in (1, 2, 3, 1, 2, 1, 1, 4) for _ in range(20)])
    assert len(machine.kept) <= 4
    assert machine.log_likelihood("a0a0a0") > machine.log_likelihood("aa00a0") + 0.5


def test_tagger_gradient_and_personal_data(spark):
    rng = np.random.default_rng(0)
    tagger = SequenceTagger(3, 4)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    windows, labels = rng.integers(0, 130, (3, 7)), rng.integers(0, 3, (3, 7))
    _, slope = tagger.gradient(windows, labels)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(slope[name]).argmax(), weight.shape)
        weight[at] += 1e-4
        above = tagger.gradient(windows, labels)[0]
        weight[at] -= 2e-4
        below = tagger.gradient(windows, labels)[0]
        weight[at] += 1e-4
        assert abs((above - below) / 2e-4 - slope[name][at]) < 1e-4
    asked = ["mail jo.doe@mail.example.com now", "at 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111.", "call +1 (555) 010-7777!",
             None, "", "no data here", "card 4111 1111 1111 1112"]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(frame, personal_data.learn_tagger(frame, max_windows=20)))
    assert [got[i].patterns for i in range(8)] == ["email:5:28", "ip:3:13", "card:5:24", "phone:5:22", "", "", "", ""]
    assert got[6].spans == ""


def test_tagger_learns_from_each_window_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(SequenceTagger, "fit", lambda self, windows, labels: seen.append(windows))
    rows = ["write to copy@example.org or call +44 20 7946 0000"] * 200 + [f"host {i} is 10.0.0.{i}" for i in range(40)]
    personal_data.learn_tagger(spark.createDataFrame([(t,) for t in rows], "text string"), max_windows=41)
    assert len(seen[0]) == len(np.unique(seen[0], axis=0)) == 2 * 41  # as they are, and disguised


def test_tagger_reads_text_without_digits():
    class Marker:
        """Takes every "z" and bracket for a part of an e-mail address."""
        def decode(self, windows):
            return np.isin(windows, [ord(c) for c in "z()"]).astype(np.uint8)

    text = "plain words " * 40 + "zz(zz)zz(zz)zz" + " and more" * 40
    assert personal_data.find_spans(["", text], Marker()) == [([], []), ([], [(480, 0, 494)])]
    across = "a" * 250 + "z" * 600
    assert personal_data.find_spans([across], Marker()) == [([], [(250, 0, 850)])]


def test_url_rules_and_aliases(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [("http://A.Bad.org/x/1", ""), ("http://alias.net/1#top", link.format("https://a.bad.org/x/1/")),
             ("http://far.net/2", '<META http-equiv="refresh" content="0; url=http://alias.net/1">'), ("http://a.bad.org/x/ok/3", ""),
             ("http://mixed.net/4", link.format("http://a.bad.org/x/ok/3")), ("http://bad.org", None), (None, None), ("bad.org/x/", ""),
             ("http://a.bad.org/x/1", None)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.org", "/x/", "block"), ("bad.org", "/x/ok/", "allow")], "host string, path string, verdict string")
    got = {r.page_id: r for r in url_rules.judge_pages(frame, rules).collect()}
    assert [got[i].verdict for i in range(9)] == ["block", "block", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (got[0].host, got[0].path, got[0].rule) == ("a.bad.org", "/x/1", "bad.org/x/")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (5, 6, 7)] == [("bad.org", "", None), ("", "", None), ("", "", None)]
    assert not url_rules.judge_pages(frame.limit(0), rules).count()


def test_relative_links_make_aliases(spark):
    cases = [("http://a.net/d/e/p.html", "next.html", "http://a.net/d/e/next.html"), ("http://b.net/d/e/p", "../x", "http://b.net/d/x"),
             ("http://c.net/d/p?id=1", "?id=2", "http://c.net/d/p?id=2"), ("http://d.net", "./x/../../y#top", "http://d.net/y"),
             ("http://e.net/d/p", "go?to=http://f.net/", "http://e.net/d/go?to=http://f.net/"), ("http://g.net/d/p", "/x/./y", "http://g.net/x/y")]
    alone = [("http://h.net/p?id=1", "#top", "http://h.net/p"), ("http://i.net/d/p", "mailto:x", "http://i.net/d/mailto:x")]
    pages = [(url, f'<meta http-equiv="refresh" content="0; url={link}">') for url, link, _ in cases + alone]
    pages += [(target, "") for *_, target in cases + alone]
    rules = spark.createDataFrame([("b.net", "/d/x", "block")], "host string, path string, verdict string")
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_rules.judge_pages(frame, rules).collect()}
    half = len(pages) // 2
    assert [got[i].alias_group == got[i + half].alias_group for i in range(half)] == [True] * len(cases) + [False] * len(alone)
    assert {i for i in got if got[i].verdict == "block"} == {1, 1 + half}


def test_links_with_character_references_make_aliases(spark):
    links = {"a": '<link rel="canonical" href="http://x.net/p?a=1&amp;b=2">', "b": '<meta http-equiv="refresh" content="0; url=http://x.net/p?a=1&#38;b=2">',
             "c": '<link rel="canonical" href="http://x.net/p?a=1&#x26;b=2">', "d": '<link rel="canonical" href="http://x.net/p?a=1&b=2">'}
    pages = [(f"http://{host}.net/", html) for host, html in links.items()] + [("http://x.net/p?a=1&b=2", "")]
    rules = spark.createDataFrame([("x.net", "/p", "block")], "host string, path string, verdict string")
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.verdict for r in url_rules.judge_pages(frame, rules).collect()} == {"block"}


def test_unescape(spark):
    cases = {"a&amp;b": "a&b", "&amp;lt;": "&lt;", "x&#233;&#x1F642;": "xé\U0001F642", "&": "&", "a&b&": "a&b&", "&#xD800;&#9999999;": "&#xD800;&#9999999;",
             "&bogus;": "&bogus;", "": "", "plain": "plain"}
    frame = spark.createDataFrame([(c,) for c in cases], "text string")
    assert {r[0]: r[1] for r in frame.select("text", url_rules.unescape(F.col("text"))).collect()} == cases


def test_long_runs_of_dots_take_linear_time():
    model = secrets.SecretModel({}, Automaton(["extraordinarily"]))
    start = time.perf_counter()
    assert model.spans("." * 1_000_000) == ([], [])
    assert time.perf_counter() - start < 1
    assert [c for _, c in secrets.candidates("see abcdefghijkl... and abcdefghijk. or a.b.c.d.e.f.g.")] == ["abcdefghijkl", "a.b.c.d.e.f.g"]


def test_passages_that_cuts_bring_together_go_too():
    windows = decontamination.build_windows([(1, "left right")])
    text = "left " * 1200 + "right " * 1200
    first, second, third = decontamination.remove_spans(pa.array([text, None, "right left"]), windows).to_pylist()
    assert (first.split(), second, third) == ([], None, "right left")


def test_few_unique_texts_are_shuffled(spark):
    """The share of unique rows taken for copies: 1 in 32 shares its position, and 1 in 100 passes the filter by chance."""
    rows = spark.range(40_000).select("id", F.xxhash64("id").alias("text_hash"))
    rows = rows.unionByName(rows.where("id < 400"))
    for options in ({}, {"filter_bytes": 1500}):  # in one filter, and in several slices of it
        marked = exact_duplicates.mark_repeated(rows, **options)
        found = {r.copied: r for r in marked.groupBy((F.col("id") < 400).alias("copied")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if("repeated").alias("suspected")).collect()}
        assert found[True].suspected == found[True].n == 800
        assert found[False].n == 39_600 and 0.02 < found[False].suspected / 39_600 < 0.06


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rng = random.Random(12)
    one, two, three = (sentence(rng, 200) for _ in range(3))
    rows = [(5, one), (2, one), (5, two), (None, three), (None, two), (7, None), (8, "")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int")
    kept = near_duplicates.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == sorted([(2, one), (5, two), (0, three)])
    assert [r.doc_id for r in kept.collect() if not r.text] == [7]
    assert near_duplicates.drop_near_duplicates(frame.limit(0)).count() == 0


def test_training_rows_have_a_bounded_number_of_features():
    sizes = np.array([0, 10, 10, 500, 3000])
    for most in (0, 7, 30, 700, 3519, 3520, 10**9):
        kept = embedding_bag.features_per_row(sizes, most)
        assert np.minimum(sizes, kept).sum() <= most
        assert kept == 3000 or np.minimum(sizes, kept + 1).sum() > most
    assert embedding_bag.features_per_row(sizes[:0], 5) == 0


def test_long_training_texts_are_learned_from_within_the_bound(spark):
    rng = random.Random(2)
    rows = [(i, " ".join([f"w{rng.randrange(9999)}" for _ in range(3000)] + ["scoundrel"] * (600 * (i % 2))), i % 2) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = embedding_bag.fit(frame, frame, "toxic", toxicity.RECIPE, max_features=20_000)
    got = by_id(embedding_bag.score(frame, model))
    assert sum((got[i].score >= 0.5) == bool(i % 2) for i, *_ in rows) >= 57


def test_tagger_finds_disguised_data_it_has_not_seen(spark):
    """All addresses and numbers are made up."""
    rng = random.Random(11)

    def made_up() -> tuple[str, int]:
        kind = rng.randrange(4)
        card = [rng.randrange(10) for _ in range(15)]
        card.append(next(d for d in range(10) if personal_data.passes_luhn("".join(map(str, [*card, d])))))
        return ("{}.{}@{}.example.org".format(rng.choice(WORDS), rng.choice(WORDS), rng.choice(WORDS)), ".".join(str(rng.randrange(256)) for _ in range(4)),
                "".join(map(str, card)), f"+{rng.randrange(10, 99)} {rng.randrange(100, 999)} {rng.randrange(1000, 9999)} {rng.randrange(1000, 9999)}")[kind], kind

    frame = spark.createDataFrame([(f"{sentence(rng, 12)} {made_up()[0]} {sentence(rng, 12)}",) for _ in range(1200)], "text string")
    tagger = personal_data.learn_tagger(frame, max_windows=1500)
    asked = [personal_data.disguised(text, personal_data.pattern_spans(text)) for text in
             (f"{sentence(rng, 20)} {made_up()[0]} {sentence(rng, 20)}" for _ in range(150))]
    found = personal_data.find_spans([text for text, _ in asked], tagger)
    assert sum(set(want) <= set(all_) for (_, want), (_, all_) in zip(asked, found)) >= 120
    plain = [sentence(rng, 60) + f" {rng.randrange(10**4)} " + sentence(rng, 9) for _ in range(100)]
    assert sum(len(all_) for _, all_ in personal_data.find_spans(plain, tagger)) <= 2


def test_added_spans_are_no_pieces_of_longer_numbers():
    class Marker:
        """Takes the digits 1 to 4 for a phone number."""
        def decode(self, windows):
            return np.where(np.isin(windows, [ord(c) for c in "1234 "]), 4, 0).astype(np.uint8)

    for text in ("order 99123412341299998", "order 12341234129999999", "order 9-123412341234", "order 123412341234 99"):
        base, spans = personal_data.find_spans([text], Marker())[0]
        assert spans == base
    assert personal_data.find_spans(["order (1234 1234 12)"], Marker())[0][1] == [(7, 3, 19)]


def test_hashing_many_words_takes_bounded_memory():
    import tracemalloc

    from tidewater.llm.text_arrays import span_hashes

    word = np.frombuffer(b"harbour ", dtype=np.uint8)
    data = np.tile(word, 1 << 19)  # 4 MB
    starts = np.arange(0, len(data), len(word))
    tracemalloc.start()
    hashes = span_hashes(data, starts, starts + 7)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(hashes)) == 1 and hashes[0] == span_hashes(word, np.array([0]), np.array([7]))[0]
    assert peak < 150e6
