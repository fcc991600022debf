"""Ranked lexical search against brute force over small documents made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ballotline.llm import lexical_search

WORDS = ["the", "Of", "and", "naïve", "ÉCLAIR", "x1", "tally", "ballot", "rare", "日本", "q"] + [f"w{i}" for i in range(60)]


def _text(rng: random.Random, length: int) -> str:
    return "".join(rng.choice(WORDS[:rng.choice((6, 30, 71))]) + rng.choice((" ", "-", "\n", "_", ". ")) for _ in range(length))


def _terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _brute(docs: list[tuple], items: list[tuple], k: int) -> dict:
    counted = [(i, Counter(_terms(text))) for i, text, *_ in docs]
    counted = [(i, held, sum(held.values())) for i, held in counted if held]
    n, total = len(counted), sum(length for *_, length in counted)
    spread = Counter(term for _, held, _ in counted for term in held)
    out = {}
    for item, text, *_ in set(items):
        scores = []
        for i, held, length in counted:
            m = 100 - 25 + 25 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[term] + 1)))
                        * (1_000_000_000 * held[term] // (1000 * held[term] + 12 * m)) for term in _terms(text) if term in held)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        listed = [(i, -cost) for cost, *_, i in sorted(scores)[:k]]
        if listed:
            out[item] = listed
    return out


def _found(df) -> dict:
    out = {}
    for row in df.orderBy("item_id", "rank").collect():
        out.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row.rank == len(out[row.item_id])
    return out


def _tables(spark, docs: list[tuple], items: list[tuple]):
    return (spark.createDataFrame(docs, "doc_id long, text string, length int, item int").repartition(6),
            spark.createDataFrame(items, "item_id int, text string, score int"))


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    docs = [(i, _text(rng, rng.choice((0, 3, 40, 200))), 0, 0) for i in range(300)]
    docs += [(300 + i, docs[7][1] + "tally", 0, 0) for i in range(60)]  # copies, so scores tie
    docs += [(900, None, 0, 0), (901, "...", 0, 0), (None, "rare ballot", 0, 0), (902, "the w1 " * 50_000, 0, 0)]
    items = [(i, _text(rng, rng.choice((1, 8, 40))), 0) for i in range(25)]
    items += [(50, None, 0), (51, "", 0), (52, "unheard words", 0), (53, "rare rare tally", 0), (53, "rare rare tally", 0)]
    monkeypatch.setattr(lexical_search, "CELLS", 5000)  # several strips a task
    tables = _tables(spark, docs, items)
    wanted = _brute(docs, items, 20)
    assert _found(lexical_search.ranked_documents(*tables)) == wanted
    assert _found(lexical_search.ranked_documents(*tables, group_chars=1000)) == wanted


def test_empty_tables(spark):
    docs, items = _tables(spark, [(1, "a b", 0, 0)], [(1, "a", 0)])
    columns = ["item_id", "rank", "doc_id", "score"]
    for found in (lexical_search.ranked_documents(docs.limit(0), items), lexical_search.ranked_documents(docs, items.limit(0))):
        assert found.columns == columns and found.count() == 0


def test_shared_terms_are_added_once():
    items = [[b"a", b"b", b"c", b"d", b"%d" % i] for i in range(50)]
    graph = lexical_search.shared_sums(items)
    # Three additions for what all items share, and one more each.
    assert graph.nodes - len(graph.terms) == 3 + 50
