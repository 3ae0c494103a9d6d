"""Small made-up documents with the odd cases every operator must stand."""

from __future__ import annotations

LONG = " ".join(f"word{k % 977}" for k in range(60_000))
SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, slot string, starts string, version string, " + ", ".join(
    f"{c} string" for c in ("gone", "hit_id", "hit_version", "good", "labelled", "found", "toxic", "fingerprint", "component_id", "lines", "row"))


def documents(spark, texts, partitions=3):
    """Rows ``(doc_id, text)`` with extra columns whose names operators might use."""
    rows = [(i, t, None, None if t is None else len(t), "s", None, "x", "v", *"abcdefghijk") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def odd(texts=()):
    """The given texts among nulls, blanks, a very long text, ties and repeated rows."""
    return [*texts, (None, None), (None, "no id here"), (901, None), (902, ""), (903, " \n\t "), (904, LONG), (905, "Same text"),
            (906, "same TEXT"), (907, "naïve É é ☃ 🎉"), (908, "repeated row"), (908, "repeated row"), (909, "no id here")]


def plain(rows):
    """Rows as sorted tuples, for comparison."""
    return sorted((tuple(r) for r in rows), key=str)
