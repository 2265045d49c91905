"""Periodic runs against their definition, on small made-up texts with odd rows."""

import hashlib
import random

import numpy as np
import pytest

from vitrina.llm.periodic_runs import periodic_runs, run_digests
from vitrina.llm.periodic_runs import word_runs as runs_of_hashes


def runs(words: list) -> list[tuple[int, int, int]]:
    """All runs by definition: extend every period from every place, keep each stretch's smallest period."""
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts() -> list[str | None]:
    draw = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b " * 4, "é " * 3000, "a b c d e f g " * 40 + "a b", "ab a b ab a b " * 9 + "b"]
    for size in [*range(1, 60), 300, 900]:
        words: list[str] = []
        while len(words) < size:
            part = [draw.choice("abcdeñ"[:draw.randint(1, 6)]) for _ in range(draw.randint(1, 9))]
            words += part * draw.choice([1, 1, 2, 4, 5, 9]) + part[:draw.randint(0, len(part))]
        texts += [draw.choice([" ", "\t ", "\n"]).join(words), " ".join(draw.choice("ab") for _ in range(size))]
    return texts


def test_equals_the_definition(spark):
    texts = made_up_texts()
    rows = [(i if i % 7 else None, t, "x", 3) for i, t in enumerate(texts)] + [(8, texts[8], "x", 3)] * 2
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").coalesce(2))
    digests = {}
    for r, d in zip(found.collect(), run_digests(found).collect(), strict=True):
        digests.setdefault(r.doc_id, []).append((r, d))
    for doc, text, _, _ in rows:
        words = (text or "").encode().split()
        expected = runs(words)
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        kept = " ".join(w.decode() for i, w in enumerate(words) if i not in dropped)
        same = [d for r, d in digests[doc] if r.text == kept and [tuple(x) for x in r.runs] == expected]
        assert same, text
        digest = same[0]
        top = min(((-n, s, p) for s, n, p in expected), default=None)
        assert digest.n_runs == len(expected)
        assert (digest.start, digest.length, digest.period) == ((top[1], -top[0], top[2]) if top else (None,) * 3)
        assert digest.exponent_milli == (1000 * -top[0] // top[2] if top else None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in sorted(expected, key=lambda r: (r[0], r[2]))).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("seed", range(60))
def test_many_small_texts_at_once(seed):
    draw = np.random.default_rng(seed)
    texts = [draw.integers(0, draw.integers(1, 4), draw.integers(0, 70)) for _ in range(30)]
    first = np.cumsum([0, *map(len, texts)])
    values = np.random.default_rng(1).integers(1, 2**63, 5).astype(np.uint64)
    found = [tuple(r) for r in runs_of_hashes(values[np.concatenate(texts)], first).tolist()]
    assert found == [(s + a, n, p) for a, t in zip(first, texts, strict=False) for s, n, p in runs(t.tolist())]


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
