"""Operators on texts against plain versions, on small rows that each test makes up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import (
    byte_pairs,
    language_id,
    license_scan,
    ngram_scores,
    personal_data,
    quality_rules,
    simhash,
    source_mix,
    url_filter,
)
from tidewater.llm.queries import vocabulary_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_words string"


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", "of", "Ä", "ß", "日本", "\n", "  ", "\t", "x1", "42", ".", "#", "''", "<|endoftext|>", "é", "\x1c", "😀", "don't", "ՙa"]
    made = ["".join(rng.choice([*parts, " ", " ", " "]) for _ in range(rng.randrange(60))) for _ in range(150)]
    return [None, "", " ", "\n\n", "a", "word " * 5000, "one two", "one two", *made]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, long, repeated and mixed texts; a column whose name clashes with one that operators add."""
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None][i % 3], "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[7], rows[7]], DOCS)


def test_encoding_equals_the_tokenizer_library(docs):
    library = Tokenizer.from_str(vocabulary_text())
    texts = odd_texts()
    for r in byte_pairs.encode_column(docs, vocabulary_text()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_equal_all_pairs(spark, docs):
    texts = odd_texts()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = simhash.near_copies(docs).collect()
    assert len(got) == len(texts) + 2
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", component[i]) for i, p in prints.items()}


def test_chains_of_near_fingerprints_are_one_component(spark):
    chain = [0, 3, 15, 63, 255, 1 << 40, (1 << 40) | 1, 1 << 63, -1]
    prints = spark.createDataFrame([(i, p - (1 << 64) if p >= 1 << 63 else p) for i, p in enumerate(chain)], "head long, fingerprint long")
    links = {(r.left, r.right) for r in simhash.near_links(prints).collect()}
    assert (7, 8) not in links and all(((chain[a] ^ chain[b]) & (2**64 - 1)).bit_count() <= 2 for a, b in links)
    from tidewater.llm.components import components
    found = {r.node: r.component for r in components(simhash.near_links(prints)).collect()}
    assert {n: found.get(n, n) for n in range(9)} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 8}


def test_urls_follow_rules_then_the_list(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    urls = ["HTTP://A.Example.org/es/1", "https://example.org/en", "http://notexample.com/de/x", "http://x.net/bad?utm_source=a#t",
            "http://www.x.net/bad/", "http://x.net/good", "no scheme", None, "http://x.org", "http://x.net/bad?id=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://x.net/bad",), (None,), ("junk",), ("http://x.net/bad",)], "link string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en", "org/", "allow"),
                   2: ("notexample.com", "/de/x", "com/de/", "block"), 3: ("x.net", "/bad", None, "block"),
                   4: ("www.x.net", "/bad/", None, "block"), 5: ("x.net", "/good", None, "allow"), 6: ("", "", None, "allow"),
                   7: ("", "", None, "allow"), 8: ("x.org", "", None, "allow"), 9: ("x.net", "/bad", None, "allow")}


def test_pages_are_listed_by_the_document_they_hold(spark, tmp_path):
    from tidewater.llm import queries
    urls = ["http://a.net/en/900.html?page=2", "http://a.net/en/1/#top", "http://a.net/en/5", "http://a.net/about", None, "http://a.net/en/3/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    labels = [(900, 1, 1), (1, 0, 0), (2, 1, 1), (3, 0, 1), (5, 1, None), (0, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.page_id: r.verdict for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "block"}


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_scores_follow_the_pair_counts_whatever_fits_the_filter(docs, filter_bytes):
    texts = odd_texts()
    tokens = {i: [None, *WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), t or "")), None] for i, t in enumerate(texts)}
    training = [tokens[r.doc_id] for r in docs.select("doc_id").collect() if r.doc_id % 5 != 1]
    words = Counter(w for own in training for w in own[1:])
    pairs = Counter(p for own in training for p in zip(own, own[1:]))
    rounded = lambda n: float(ngram_scores.LEVEL_COUNTS[ngram_scores.levels_of(np.array([n]))[0]])
    assert all(abs(rounded(n) - n) <= 0.08 * n for n in range(5000)) and all(rounded(n) == n for n in range(7))
    space = words.total() + 0.5 * (len(words) + 1)
    plain = lambda a, b: ((min(rounded(pairs[a, b]), words[a]) + ngram_scores.SMOOTHING * (words[b] + 0.5) / space)
                          / (words[a] + ngram_scores.SMOOTHING))
    for history in [None, "word", "one", *list(words)[:20]]:
        assert math.isclose(sum(plain(history, w) for w in [*words, "unseen"]), 1, abs_tol=0.01)
    got = {r.doc_id: r.score for r in ngram_scores.score_texts(docs, F.col("doc_id") % 5 == 1, filter_bytes=filter_bytes).collect()}
    right = {i: sum(math.log10(plain(a, b)) for a, b in zip(own, own[1:])) for i, own in tokens.items()}
    assert got.keys() == right.keys()
    # The filter takes one in a thousand pairs for another.
    assert np.mean([math.isclose(got[i], right[i], rel_tol=1e-9) for i in right]) > 0.95
    assert math.isclose(sum(got.values()), sum(right.values()), rel_tol=1e-3)


def test_base_scores_equal_exact_counts(docs):
    texts = odd_texts()
    held = lambda i: i % 5 == 1
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), t or "")), None] for i, t in enumerate(texts)}
    counts = Counter(w for r in docs.select("doc_id").collect() if not held(r.doc_id) for w in tokens[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    for r in ngram_scores.score_texts(docs, F.col("doc_id") % 5 == 1).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_filter_gives_every_count_its_level():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 1 << 52, 5000, dtype=np.uint64))
    counts = rng.zipf(1.5, len(grams)).clip(1, 10**6)
    levels = ngram_scores.levels_of(counts)
    words = ngram_scores.filter_slice(grams, levels)
    held = ngram_scores.CountFilter(words, np.array([0, len(words)]), np.ones(1, np.int64))
    found, right = held.counts(grams), ngram_scores.LEVEL_COUNTS[levels]
    assert (found >= right).all() and (found == right).mean() > 0.995
    assert (held.counts(grams + np.uint64(1)) > 0).mean() < 0.004


def test_a_full_slice_leaves_out_whole_levels():
    levels = np.sort(np.random.default_rng(3).integers(1, 9, 1000))[::-1]
    grams = np.arange(1000, dtype=np.uint64)
    builder = ngram_scores.SliceBuilder(300)
    left = np.concatenate([builder.add(grams[i:i + 90], levels[i:i + 90])[0] for i in range(0, 1000, 90)])
    assert sorted([*left, *builder.grams]) == grams.tolist() and set(levels[left.astype(int)]) == set(range(1, builder.lowest))
    assert builder.levels.sum() <= 300 * 64 / ngram_scores.BITS_PER_ENTRY < builder.levels.sum() + levels[levels == builder.lowest - 1].sum()


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (20 + i % 90), None, "abc"[i % 3] if i % 7 else None, "x") for i in range(3000)] + [(9999, None, None, "a", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    plan = source_mix.mix_plan(docs).toPandas()
    assert len(plan) == 3001 and (plan.taken <= 2 * plan["size"]).all()
    sources = plan.groupby(plan.source.fillna("~")).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert math.isclose(sources.target.sum(), 1.5 * sources["size"].sum(), rel_tol=1e-9)
    assert ((sources.taken - sources.target).abs() < 2 * source_mix.BLOCK_WORDS).all()
    again = source_mix.mix_plan(docs).toPandas()
    assert dict(zip(plan.doc_id, plan.taken, strict=True)) == dict(zip(again.doc_id, again.taken, strict=True))
    texts = source_mix.mix_texts(docs).toPandas()
    assert texts.text.fillna("").str.split().str.len().sum() == plan.taken.sum()
    assert list(texts.columns) == docs.columns


def test_quality_counts_equal_a_plain_count(docs):
    texts = odd_texts()
    for r in quality_rules.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_copies_of_one_text_leave_the_band_of_the_others(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(150)) for _ in range(80)]
    rows = [(i, t, "en", None, "x") for i, t in enumerate([*texts, *texts[:1] * 120])]  # 60 % are the first text
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(r.text for r in quality_rules.distinct_texts(docs.select("text")).collect()) == sorted(texts)
    judged = quality_rules.judge_quality(docs).collect()
    alone = {r.doc_id: r for r in quality_rules.judge_quality(docs.where("doc_id < 80")).collect()}
    assert len(judged) == 200 and sum(r.kept for r in judged) >= 195
    for r in judged:
        same = alone[r.doc_id if r.doc_id < 80 else 0]
        assert r.kept == same.kept and math.isclose(r.log2_perplexity, same.log2_perplexity, rel_tol=1e-9)


def test_model_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    model = quality_rules.KneserNey(*np.unique(rng.integers(0, 1 << 24, 20000) & 0o03070307, return_counts=True))
    for history in (0o030703, 0o010203, 0o777777):
        assert math.isclose(model.chance(np.arange(64) + (history << 6)).sum(), 1.0, abs_tol=1e-6)


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    parts = ["a.b", "@", "x-y.com", ".", "1", "23", "255.1.2.3", "999.1.1.1", "4111 1111 1111 1111", "+1 (20", ") 555-0100", " ", "-", "é"]
    for _ in range(3000):  # invented fragments, joined at random
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for kind, pattern in (("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if 16 <= len(digits) <= 19 and personal_data.luhn(digits) if kind == "card" else 8 <= len(digits) <= 15:
                    plain.append((kind, *m.span()))
        assert personal_data.pattern_spans(text) == plain


def test_field_adds_tokens_and_leaves_ordinary_numbers(spark):
    # Invented texts; none of the numbers belongs to anybody.
    texts = ["la mano token = \"0c497b5014f705c0be648d68b816f88c209136eb\" de", "in 1987 there were 4000 of them, version 2.1.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.personal_spans(table).collect()}
    assert got == {0: [("secret", "0c497b5014f705c0be648d68b816f88c209136eb")], 1: [], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in personal_data.mask_texts(table).collect()}
    assert clean == {0: "la mano token = \"<secret>\" de", 1: texts[1], 2: None, 3: ""}


def test_long_chains_are_decoded_like_short_ones():
    field = personal_data.train_field()
    sentence = "card 4000 1234 5678 9010 and 7 x y z p q r s t, "  # made up; the number has a wrong check digit
    numbers = "12 " * 30_000
    (_, short), (_, mixed), (_, many) = personal_data.find_spans([sentence, numbers, sentence * 2000], field)
    assert short and not mixed
    assert many == [(k, a + i * len(sentence), b + i * len(sentence)) for i in range(2000) for k, a, b in short]
    assert [len(g) for g in personal_data._like_lengths([3, personal_data.PADDED_WORDS + 1, 3])] == [2, 1]


def test_secrets_in_long_runs_are_found_alone():
    # Made up for the test; the token opens nothing.
    token = "0c497b5014f705c0be648d68b816f88c209136eb"
    text = "https://example.org/find?" + "&".join(f"name=some-{w}" for w in ("value", "thing", "other") * 10) + f"&token={token}&kind=plain"
    ((_, spans),) = personal_data.find_spans([text], personal_data.train_field())
    assert len(text) > 400 and [(s[0], text[s[1]:s[2]]) for s in spans] == [("secret", token)]
    assert personal_data.word_shape("." * 300 + "7") == "." * 300 + "9"


def test_notices_on_both_sides_of_the_likeliest_are_found():
    text = ("Released under the MIT License. Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
            "file except in compliance with the License. Licensed under CC BY 4.0.")
    found = license_scan.scan_text(text, license_scan.TEMPLATES)
    assert [f[0] for f in found] == ["MIT", "Apache-2.0", "CC-BY-4.0"]
    assert license_scan.scan_text("", license_scan.TEMPLATES) == []


def test_short_notices_are_found_in_long_lines():
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(90))
    notices = {"CC-BY-4.0": "Licensed under CC BY 4.0.", "MIT": "Released under the MIT License.",
               "Apache-2.0": "Licensed under the Apache License,\n# Version 2.0."}
    for name, notice in notices.items():
        text = f"{prose()} {notice} {prose()}"
        (found,) = license_scan.scan_text(text, license_scan.TEMPLATES)
        assert found[0] == name and text[found[1]:found[2]] == notice[:-1] and found[3] > 0.3


def test_license_notices_and_their_wording(spark):
    rows = [(1, "text\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "we licensed the song to a film"), (3, None),
            (4, "Licensed under the Apache License, Version 1.1. Released under the MIT License.")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.differences) for r in got) == [
        (1, "Apache-2.0", []), (4, "Apache-1.1", []), (4, "MIT", [])]


@pytest.mark.parametrize(("notice", "license"), [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"), ("Licensed under the GNU GPL v3.", "GPL-3.0"),
    ("Licensed under the GNU General Public License, version 7.", "GPL"), ("Released under the GNU General Public License.", "GPL"),
    ("distributed under the terms of the GNU Lesser General Public License, version 2.1", "LGPL-2.1"), ("under the AGPLv3", "AGPL-3.0"),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"), ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("Released under CC0 1.0.", "CC0-1.0"), ("Released under the ISC License.", "ISC"), ("under the BSD 2-Clause License", "BSD-2-Clause"),
    ("under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC-BY-SA-3.0"), ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
    (license_scan._BSD + ".", "BSD"), (license_scan._BSD_CONDITIONS.replace("<...>", "\n1.") + "\nTHIS SOFTWARE IS PROVIDED", "BSD-2-Clause"),
    (license_scan._BSD_CONDITIONS.replace("<...>", "*") + " 3. Neither the name of the copyright holder nor the names of its contributors "
     "may be used to endorse or promote products derived from this software", "BSD-3-Clause")])
def test_licenses_and_versions_are_told_apart(spark, notice, license):
    docs = spark.createDataFrame([(1, f"Some words. {notice} More words.")], "doc_id long, text string")
    assert [r.license for r in license_scan.scan_licenses(docs).collect()] == [license]


@pytest.mark.parametrize(("wanted", "changed", "differences"), [
    ("any person", "anyone", ["any ->", "person -> anyone"]), ("hereby ", "", ["hereby ->"]), ("copy of", "full copy of", ["-> full"]), ("", "", [])])
def test_changed_words_of_a_license_are_listed(wanted, changed, differences):
    wording = license_scan.LICENSES["MIT"][2][0]
    text = f"some words before it. {wording.replace(wanted, changed, 1)}, and some behind"
    ((license, start, end, _, found),) = license_scan.scan_text(text)
    assert (license, found) == ("MIT", differences) and text[start:end].startswith("Permission is") and text[start:end].endswith("restriction")


@pytest.mark.parametrize(("text", "licenses"), [
    ("License: MIT", ["MIT"]), ("  Apache License\n  Version 2.0, January 2004\n", ["Apache-2.0"]), ("MIT License\n\nCopyright (c) 2020", ["MIT"]),
    ("Licensed under CC BY 4.0. " * 40, ["CC-BY-4.0"] * 40), ("we licensed the song and lost the city license to mit students", []),
    ("under an MIT-style license", []), ("permission is granted to enter the park free of charge", []), (license_scan.LICENSES["MIT"][2][0].replace("Software", "film") * 2, ["MIT"] * 2)])
def test_headings_labels_and_prose(text, licenses):
    assert [found[0] for found in license_scan.scan_text(text)] == licenses


def test_alignment_needs_the_fewest_changes():
    rng = random.Random(3)
    for _ in range(300):
        wording, words = (tuple(rng.choice("abc") for _ in range(rng.randrange(1, 6))) for _ in range(2))
        begin, end, differences = license_scan.aligned(wording, list(words), frozenset())
        distance = lambda a, b: len(a) + len(b) if not a or not b else min(
            distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))
        assert len(differences) == distance(wording, words[begin:end])
        assert len(differences) == min(distance(wording, words[i:j]) for i in range(len(words) + 1) for j in range(i, len(words) + 1))


def test_languages_of_held_out_texts(spark):
    words = {"en": "the house and water with thing other", "de": "das haus und wasser mit nicht andere", "fr": "la maison avec eau chose autre été"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(words[lang].split()) for _ in range(12)), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    rows += [(900, None, "en"), (901, "123 !?", "en"), (902, "日本", None), (903, "", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 4 == 2).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:120])
    assert [got[i].lang_pred for i in (900, 901, 903)] == ["und"] * 3 and got[902].lang_pred in words
    assert all(0 <= r.score <= 1 for r in got.values())


def test_empty_tables_give_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    never = F.col("doc_id") < 0
    for result in (byte_pairs.encode_column(docs, vocabulary_text()), simhash.near_copies(docs), ngram_scores.score_texts(docs, never),
                   source_mix.mix_plan(docs), source_mix.mix_texts(docs), quality_rules.judge_quality(docs),
                   personal_data.personal_spans(docs), license_scan.scan_licenses(docs), language_id.identify_languages(docs, never)):
        assert result.count() == 0


def test_queries_run_over_a_folder(spark):
    from tidewater.llm import queries
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    known = queries.document_languages(spark, folder).join(queries.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    assert known.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
