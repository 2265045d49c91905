"""Counting the words of labelled texts."""

import pyarrow as pa

from vitrina.llm.language import count_words


def test_words_are_counted_while_texts_arrive():
    taken = []

    def texts():
        for i in range(5):
            taken.append(i)
            yield pa.RecordBatch.from_pydict({"text": [f"Uno dos {i}", "uno UNO"], "lang": ["es", "es"]})

    counted = count_words(texts())
    assert {(r["lang"], r["word"], r["n"]) for r in next(counted).to_pylist()} == {("es", "uno", 3), ("es", "dos", 1), ("es", "0", 1)}
    assert taken == [0]
