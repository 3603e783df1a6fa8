"""The phrase index against a plain search through every text."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> tuple[list, list]:
    """Random texts of few words, so that passages of three repeat by chance; odd rows among them."""
    rng = random.Random(5)
    made = lambda n: "".join(rng.choice(["a", "B", "c'c", "é1", "日本", "x"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, made(rng.randrange(12))) for i in range(12)]
    docs = [(i, made(rng.randrange(60)), "k", "h") for i in range(80)]
    docs += [(80, None, None, None), (81, "", "k", "h"), (82, "a " * 3000, "k", "h"), docs[3], docs[3]]
    return docs, [*items, (3, "a second text of item three"), (None, "b a x"), (50, None), (51, "..."), (52, "日本"), items[2]]


def expected(docs: list, items: list, length: int) -> list[tuple]:
    passages = {}
    for key, text in items:
        own = words_of(text)
        for i in range(max(1, len(own) - length + 1) if own else 0):
            passages.setdefault(tuple(own[i:i + length]), set()).add("" if key is None else str(key))
    out = []
    for doc_id, text, *_ in docs:
        own, hit, found = words_of(text), set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(own) - n + 1):
                if names := passages.get(tuple(own[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= names
        out.append((doc_id, len(own), len(hit), sorted(found), bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("part", [200_000, 5])
def test_passages_equal_a_plain_search(spark, texts, monkeypatch, part):
    monkeypatch.setattr(phrase_index, "PART_PHRASES", part)
    docs, items = texts
    frame = spark.createDataFrame(docs, "doc_id long, text string, block string, hit string").repartition(3)
    got = phrase_index.benchmark_overlap(frame, spark.createDataFrame(items, "item_id long, text string"), 3)
    assert sorted(tuple(r) for r in got.collect()) == expected(docs, items, 3)


def test_words_near_each_other_in_any_order(spark):
    docs = [(1, "one x two x x three"), (2, "three two one"), (3, "one two x x x x three"), (4, "one two"), (5, "three one")]
    index = phrase_index.word_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    got = {r.doc: [(m.item, m.start, m.end) for m in r.matches] for r in phrase_index.find_phrases(index, items, 3, within=6).collect()}
    assert got == {1: [("q", 0, 6)], 2: [("q", 0, 3)], 3: [], 4: [], 5: []}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert phrase_index.benchmark_overlap(docs, items).count() == 0
    assert [tuple(r) for r in phrase_index.benchmark_overlap(some, items).collect()] == [(1, 2, 0, [], False)]
