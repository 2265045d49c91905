"""The corpus pipeline on documents that do not name their language."""

from corpus_pipeline import keep_languages


def test_texts_stay_where_no_language_is_named(spark):
    rows = [(1, "the old house", None), (2, "12 !", None), (3, None, None), (4, "été", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
