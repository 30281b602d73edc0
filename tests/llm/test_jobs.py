"""The text jobs and the corpus pipeline on small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from tidewater.llm import jobs, quality

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = {"en": "the river ran past old mills and through green fields where nobody lived any more".split(),
         "de": "der Fluss lief an alten Mühlen vorbei und durch grüne Felder wo niemand mehr wohnte".split()}
#: pieces of made-up credentials and contact data, joined at random for the tests
PIECES = ["password", "Api_Key", "TOKEN", "secret", ":", "=", " = ", "'", '"', " ", " ", "\n", "AKIA", "QX7" * 5, "0123456789abcdef", "9f",
          "Zm9v+/", ".", "..", "-", "@", "mail", "example.org", "ana", "10", "255", "256", ".1.2.3", "4111 1111 1111 1111", "4111-1111",
          "+55 (11) 9", "8765-4321", "+", "(", ")", "é", "日本"]
URLS = [f"{scheme}{host}{path}" for scheme in ("http://", "HTTPS://", "") for host in ("example.org", "A.Example.ORG", "myexample.org",
        "shop.com", "com", "shop.de", "") for path in ("", "/", "/es/1", "/es", "/en/12", "/fr/a?b=/de/", "/de/a#x", "?q=/fr/", "/DE/")]


def _write(spark, folder: str, documents: list, labels: list, benchmark: list, pages: list) -> str:
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS),
                               ("benchmark", benchmark, "item_id long, text string"),
                               ("pages", pages, "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(21)
    texts = []
    for i in range(160):
        lang = "de" if i % 4 == 0 else "en"
        texts.append((" ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(30, 80))) + (" ## $$ ##" * 9 if i % 5 == 1 else ""), lang))
    texts += [("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 40))), None) for _ in range(240)]
    texts += [texts[2], texts[2], (texts[3][0] + " so", "en"), (None, "en"), (None, None), ("", "en"), ("  \n", "en"), ("word " * 20_000, "en")]
    return [(i, text, lang, "made up", len(text or "")) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def benchmark(rows) -> list[tuple]:
    return [(3, " ".join(rows[6][1].split()[4:18])), (20, rows[7][1]), (100, "Old MILLS and"), (5, None), (6, "?")]


@pytest.fixture(scope="module")
def labels(rows) -> list[tuple]:
    return [(i, int(i % 5 != 1), int(i % 4 == 0)) for i in range(160)] + [(161, None, None)]


@pytest.fixture(scope="module")
def folder(spark, rows, labels, benchmark, tmp_path_factory) -> str:
    pages = [(i, url, None) for i, url in enumerate([*URLS, None, URLS[3]])]
    return _write(spark, str(tmp_path_factory.mktemp("tables")), rows, labels, benchmark, pages)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return _write(spark, str(tmp_path_factory.mktemp("empty")), [], [], [], [])


def _by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


SECRETS = {
    "assign": (r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m[0])) <= 15),
}


@pytest.mark.parametrize("job, kinds", [(jobs.secret_scan, SECRETS), (jobs.personal_data_scan, PERSONAL)])
def test_pattern_spans_are_those_of_the_plain_expressions(spark, folder, rows, job, kinds):
    got, total = _by_id(job(spark, folder)), dict.fromkeys(kinds, 0)
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        spans = sorted((m.start(), k, name, m.end()) for k, (name, (pattern, passes)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text or "") if passes(m))
        listed = [f"{name}:{start}:{end}" for start, _, name, end in spans]
        assert got[i].base_sha256 == _sha(",".join(listed)), (text, listed, got[i].spans)
        assert set(listed) <= set(got[i].spans.split(","))
        for name in kinds:
            count = sum(s[2] == name for s in spans)
            assert got[i][f"n_{name}"] == count
            total[name] += count
    assert min(total.values()) > 0


def test_benchmark_report(spark, folder, rows, benchmark):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))

    got = _by_id(jobs.benchmark_decontamination(spark, folder))
    for i, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in benchmark:
            parts = words(passage)
            size = min(10, len(parts))
            windows = {tuple(parts[a:a + size]) for a in range(len(parts) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) == (len(own), len(hit), len(found), bool(hit))
        assert got[i].items_sha256 == _sha(",".join(sorted(found)))
    assert got[6].contaminated and got[7].contaminated


def test_fingerprints(spark, folder, rows):
    got = _by_id(jobs.simhash_near_dedup(spark, folder))
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
        shingles = [" ".join(words[a:a + 3]) for a in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        code = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{code:016x}"


def test_rules_of_addresses(spark, folder):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block")]
    got = _by_id(jobs.url_filter(spark, folder))
    for i, url in enumerate([*URLS, None, URLS[3]]):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = _lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (verdict or "allow"), url


@pytest.mark.parametrize("job, parts, held, label", [(jobs.quality_scores, 5, 0, "quality"), (jobs.toxicity_scores, 4, 2, "toxic")])
def test_held_out_labels_are_not_learned(spark, folder, rows, labels, benchmark, tmp_path, job, parts, held, label):
    def out(i):
        return crc32(str(i).encode()) % parts == held

    other = [(i, 1 - q, 1 - t) if out(i) and q is not None else (i, q, t) for i, q, t in labels]
    assert other != labels
    got, again = _by_id(job(spark, folder)), _by_id(job(spark, _write(spark, str(tmp_path / "other"), rows, other, benchmark, [])))
    assert {i: r.held_out for i, r in got.items()} == {i: out(i) for i, *_ in rows}
    assert {i: r.score for i, r in got.items()} == pytest.approx({i: r.score for i, r in again.items()}, abs=1e-6)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got.values())


def test_language_report(spark, folder, rows):
    got = _by_id(jobs.document_languages(spark, folder))
    assert {i: r.held_out for i, r in got.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i, *_ in rows}
    assert all(got[i].lang_pred == lang for i, _, lang, *_ in rows[:160])
    for i, text, *_ in rows:
        assert (got[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or "")), text


@pytest.mark.parametrize("job", [jobs.secret_scan, jobs.personal_data_scan, jobs.benchmark_decontamination, jobs.simhash_near_dedup,
                                 jobs.exact_dedup, jobs.url_filter, jobs.quality_scores, jobs.toxicity_scores, jobs.document_languages])
def test_tables_without_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_pipeline_stages(spark, folder, no_rows, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = {i: t or "" for i, t, *_ in rows}
    scores = quality.score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    good = {r.doc_id for r in scores.where("predicted = 1").collect()}
    assert 0 < len(good) < len(rows)
    assert set(_by_id(corpus_pipeline.keep_good(spark, docs, folder))) == good
    assert set(_by_id(corpus_pipeline.keep_one_copy(spark, docs, folder))) == {max(k for k in text if text[k] == t) for t in text.values()}
    groups = _by_id(jobs.simhash_near_dedup(spark, folder))
    assert set(_by_id(corpus_pipeline.keep_one_variant(spark, docs, folder))) == {r.component_id for r in groups.values()}
    cut = _by_id(corpus_pipeline.cut_benchmark(spark, docs, folder))
    hit = {r.doc_id for r in jobs.benchmark_decontamination(spark, folder).where("contaminated").collect()}
    assert {i for i in text if (cut[i].text or "") != text[i]} == hit and not cut[7].text.strip()
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text is not None)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, spark.read.parquet(f"{no_rows}/documents.parquet"), no_rows)
        assert kept.columns == docs.columns and kept.collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies")
def test_whole_pipeline(spark, folder, no_rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    assert docs.where(F.length("text") > 0).count() > 50
    assert set(_by_id(corpus_pipeline.run(spark, folder))) == set(_by_id(docs))
    assert corpus_pipeline.run(spark, no_rows).collect() == []
