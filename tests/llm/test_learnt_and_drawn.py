"""What the learnt operators make of odd input, and the draws of the source mix. All texts are made up for the tests."""

import random
import string

from pyspark.sql import functions as F

from vitrina.llm.language import fit_language_model, identify_language
from vitrina.llm.mixing import inclusion, mix_sources
from vitrina.llm.passage_quality import fit_quality_model, score_quality

ENGLISH = "the river runs past a small green house where old stones lie in warm light and people talk about weather".split()
GERMAN = "der fluss fliesst an einem kleinen haus vorbei wo alte steine im warmen licht liegen und leute reden".split()


def test_a_tiny_language_keeps_its_words_and_takes_no_others(spark):
    draw = random.Random(3)
    rare = ["".join(draw.choices("bcdefghinorst", k=7)) for _ in range(300)]
    rows = [(" ".join(draw.choices(ENGLISH + rare, k=40)), "en") for _ in range(200)] + [(" ".join(draw.choices(GERMAN, k=40)), "de") for _ in range(100)]
    known = spark.createDataFrame([*rows, ("salve mundus alma", "la"), ("vale amice care", "la")], "text string, lang string")
    model = fit_language_model(known)
    texts = [(w, "en") for w in {*ENGLISH, *rare}] + [("salve", "la"), ("care vale", "la"), ("mundusque", "la"), ("kleinen steine", "de")]
    found = identify_language(spark.createDataFrame(texts, "text string, lang string"), model)
    assert found.where("lang != lang_pred").collect() == []


def test_each_language_keeps_its_most_frequent_words(spark):
    rows = [("often often often " + " ".join(f"w{chr(97 + i)}{chr(97 + j)}" for j in range(26)), "en") for i in range(20)] + [("salve mundus", "la")]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"), most_words=50)
    assert 20 < len(model.words[0]) < 90
    found = identify_language(spark.createDataFrame([("often",), ("mundus",)], "text string"), model)
    assert [r.lang_pred for r in found.collect()] == ["en", "la"]


def test_texts_of_random_letters_are_not_good(spark):
    draw = random.Random(5)
    good = lambda: " ".join(draw.choices(ENGLISH, k=150))
    noise = lambda: " ".join("".join(draw.choices(string.ascii_lowercase, k=len(w))) for w in draw.choices(ENGLISH, k=150))
    rows = [(i, good() if i % 4 else "#$% " * 90) for i in range(200)] + [(1000 + i, noise()) for i in range(40)] + [(2000 + i, good()) for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_quality_model(texts, texts.where("doc_id < 200").selectExpr("doc_id", "int(doc_id % 4 > 0) as quality"))
    found = score_quality(texts.where("doc_id >= 1000").selectExpr("*", "true as held_out"), model).collect()
    assert [r.doc_id for r in found if r.predicted != (r.doc_id >= 2000)] == []


def test_documents_have_their_own_odds_and_sources_meet_their_targets(spark):
    draw = random.Random(7)
    sizes = [(i, draw.choice([3, 40, 900])) for i in range(3000)]
    rows = [(i, "w " * n, "ab"[i % 2], 1.0, "x", n) for i, n in sizes]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mean double, part string, size int")
    assert mix_sources(docs).count() == len(rows)  # columns named as the plan's own
    found = mix_sources(docs.select("doc_id", "text", "source")).collect()
    for source in "ab":
        mine = [r for r in found if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in mine) - mine[0].target) <= 900
        copies = {n: [r.copies for r in mine if r["size"] == n] for n in (3, 900)}
        assert sum(copies[900]) / len(copies[900]) > sum(copies[3]) / len(copies[3]) + 0.05


def test_odds_stay_between_none_and_one_and_keep_their_mean(spark):
    rows = spark.range(1, 100).select((F.col("id") / 100).alias("part")).crossJoin(spark.range(11).select((F.col("id") / 10).alias("preference")))
    found = rows.withColumn("odds", inclusion(F.col("part"), F.col("preference"), F.lit(0.5)))
    assert found.where("odds <= 0 or odds >= 1").count() == 0
    assert found.groupBy("part").agg(F.avg("odds").alias("mean")).where("abs(mean - part) > 1e-9").count() == 0
