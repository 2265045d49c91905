"""Ranked search against a plain version of its scoring rule, on small made-up texts with odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from vitrina.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, term string, score string, rank int"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(documents: list[tuple], items: dict, k: int) -> set[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text in documents]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item, wanted in items.items():
        scores = []
        for doc, c in counts:
            length = 10 + 90 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted)
            scores.append((-score, 2**63 if doc is None else doc, doc))
        out |= {(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return out


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    draw = random.Random(3)
    words = ["".join(draw.choice("abÑéZ7") for _ in range(draw.randint(1, 3))) for _ in range(150)]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", "_\n", ", "]) for _ in range(draw.randint(1, 80))) for _ in range(120)]
    rows = list(enumerate(texts)) + [(500, texts[3]), (400, texts[3]), (7, texts[7]), (None, texts[9]), (600, None), (601, ""), (602, "-- _"), (603, " ".join(words * 90))]
    return rows


def test_equals_the_rule(spark, documents):
    df = spark.createDataFrame([(*r, "x", "y", 1) for r in documents], SCHEMA).repartition(3)
    items = [("a", documents[3][1]), ("b", "a b é nowhere"), ("b", "Ñ"), ("c", None), ("d", "nowhere"), (None, documents[5][1]), ("e", documents[603 - 476][1])]
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    table = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id string, text string, doc long")
    expected = best(documents, wanted, 10)
    for most in (1 << 20, 40):
        found = ranked_search(df, table, most_pairs=most)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_empty_tables(spark, documents):
    df, none = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "a b")], "item_id string, text string")
    assert ranked_search(none, items).count() == 0
    assert ranked_search(df, items.limit(0)).count() == 0
