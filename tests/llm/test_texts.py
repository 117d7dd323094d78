import pyarrow as pa

from jobmart.llm.texts import text_slices


def test_slices_hold_at_most_the_given_bytes_or_one_text():
    texts = ["a" * 40, None, "é" * 30, "b" * 300, "", "c" * 99, "d"]
    parts = [p["text"].to_pylist() for p in text_slices(pa.record_batch({"text": texts}), most=100)]
    assert parts == [["a" * 40, None, "é" * 30], ["b" * 300], ["", "c" * 99, "d"]]
