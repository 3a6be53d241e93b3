"""Benchmark passages in very long texts: work grows with their length, not with its square."""

from eventide.llm import decontamination


def test_long_items_and_documents(spark):
    """An item of 50,000 words (made up) stands whole in the middle of a document of 300,000 words."""
    item = " ".join(f"q{i}" for i in range(50_000))
    text = " ".join(["x y z"] * 50_000) + " " + item + " " + " ".join(["u v"] * 50_000)
    docs = spark.createDataFrame([(1, text), (2, "q7 q8 q9")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "contaminated").collect()
    assert sorted(tuple(r) for r in found) == [(1, 300_000, 50_000, True), (2, 3, 0, False)]
