"""The labeller of page blocks learns from whole pages."""

from vitrina.llm import html_text


def test_pages_with_a_long_head_give_texts_to_learn_from(spark, monkeypatch):
    page = f"<html><head><script>{'var a;' * 20_000}</script></head><body><p>The river runs past the house.</p></body></html>"
    seen, layout = set(), html_text.layout
    monkeypatch.setattr(html_text, "layout", lambda texts, draw: seen.update(texts) or layout(texts, draw))
    html_text.fit_block_labeller(spark.createDataFrame([(1, page)], "page_id long, html string"), layouts=20)
    assert "The river runs past the house." in seen
