"""Licence phrases against a plain search, and notices with changed words, on small made-up texts with odd rows."""

import random
import re

import pytest

from vitrina.llm.license_scan import NOTICES, PHRASES, license_labels, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, words string, found int, label string"


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text: str | None) -> list[tuple[int, str]]:
    have = words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(have)) if have[i:i + len(phrase.split())] == phrase.split())


@pytest.fixture(scope="module")
def scanned(spark):
    draw = random.Random(2)
    parts = ["GNU", "General", "public", "License", "apache", "cc", "BY", "mit", "license", "Ñu", "é", "the", "general public", "gnu general public license"]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", "-", ", ", "\n"]) for _ in range(draw.randint(1, 90))) for _ in range(150)]
    texts += [None, "", "-- ", "cc by", "CC-BY cc by-by", "the mit licenses", texts[0], texts[0], "word " * 30_000 + "MIT license"]
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(None, texts[1], "x", 1, "y"), (1, texts[1], "x", 1, "y")]
    return rows, license_labels(license_scan(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()


def test_phrases_equal_a_plain_search(scanned):
    rows, found = scanned
    expected = []
    for doc, text, *_ in rows:
        at = places(text)
        expected.append((doc, len(words(text)), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({label for _, label in at}))))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(expected, key=key)
    for r in found:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 and (r.score >= 0.5) == bool(r.labels)


def test_notices_are_found_with_a_changed_word_and_need_their_key_phrases(spark):
    rows = []
    for number, notice in enumerate(NOTICES):
        have, free = notice.text.split(), 0
        keys = {w for k in notice.keys for w in k.split()}
        rows.append((number, "Some prose before. " + notice.text.upper() + ". And after"))
        free = next((i for i, w in enumerate(have) if not set(words(w)) & keys and len(words(w)) == 1 and len(have) > 8), None)
        if free is not None:
            rows.append((100 + number, " ".join([*have[:free], "changed", *have[free + 1:]])))
        rows.append((200 + number, " ".join(w for w in have if not set(words(w)) & keys)))
    found = {r.doc_id: r for r in license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, _ in rows:
        labels = {n.label for n in found[doc].notices}
        assert (NOTICES[doc % 100].label in labels) == (doc < 200), doc
    assert found[0].notices[0].start == 3 and found[0].notices[0].share == 1


def test_empty_table(spark):
    assert license_labels(license_scan(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
