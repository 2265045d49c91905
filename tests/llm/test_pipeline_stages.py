"""Every stage of the corpus pipeline on small made-up documents, whose other columns have names that operators use."""

import pytest

from corpus_pipeline import STAGES

CLASHING = ["score", "lang_pred", "lines_removed", "size", "target", "copies", "copy", "content", "component_id", "_content", "a.b"]
LONG = " ".join(f"word{i}" for i in range(60))
ITEM = " ".join(f"question{i}" for i in range(20))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q", ITEM)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, with_length: bool = True):
    texts = [LONG, LONG + " more", "the first line of all\n" + LONG[:200], None, "", "12 !", ITEM, "a short text"]
    rows = [(i, t, "en", "ab"[i % 2], *([len(t or "")] if with_length else []), *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    names = ["doc_id long", "text string", "lang string", "source string", *(["n_chars long"] if with_length else []), *(f"`{c}` string" for c in CLASHING)]
    return spark.createDataFrame(rows, ", ".join(names))


# Documents that each stage drops from the input as it is.
DROPPED = {"language ID": {3, 4, 5}, "line dedup": {1}, "near-duplicate documents": {1}, "benchmark decontamination": {6}, "source mix": set()}


@pytest.mark.parametrize("name, stage", STAGES)
@pytest.mark.parametrize("with_length", [True, False])
def test_stage(spark, tables, name, stage, with_length):
    docs = documents(spark, with_length)
    out = stage(spark, docs, tables)
    assert out.columns[:len(docs.columns)] == docs.columns
    if name != "source mix":
        assert out.columns == docs.columns
    found = out.collect()
    if name != "source mix":
        assert {r.doc_id for r in found} == set(range(8)) - DROPPED[name]
    for r in found:
        assert [r[c] for c in CLASHING] == [f"{c}{r.doc_id}" for c in CLASHING]


def test_stages_on_an_empty_table(spark, tables):
    for _, stage in STAGES:
        assert stage(spark, documents(spark).limit(0), tables).count() == 0
