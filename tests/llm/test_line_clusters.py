"""Clusters of similar lines must not grow with the corpus by chance."""

import random

from pyspark.sql import functions as F

from vitrina.llm.line_dedup import line_clusters
from vitrina.llm.sketch import Sketch


def test_lines_that_share_a_phrase_form_no_cluster(spark):
    # Made up for the test: each line shares one phrase with the next, and only the last is a near copy.
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=8))
    phrases = [[word() for _ in range(12)] for _ in range(201)]
    lines = [[*phrases[i], *(word() for _ in range(20)), *phrases[i + 1]] for i in range(200)]
    lines.append([*lines[-1][:-1], "other"])
    docs = spark.createDataFrame([(" ".join(x),) for x in lines], "text string")
    counts = spark.sparkContext.broadcast(Sketch(20).counts)
    found = line_clusters(docs, counts, 5, 80).groupBy("component").agg(F.count("*").alias("lines")).collect()
    assert [r.lines for r in found] == [2]
