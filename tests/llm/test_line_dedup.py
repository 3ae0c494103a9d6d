from __future__ import annotations

import random

from ledgercheck.llm import line_dedup

from .rows import documents, odd, plain


def _brute(texts, window=3):
    """First occurrence of each run of lines by id and place; later ones are cut."""
    first, covered = {}, {}
    order = sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0))
    for i, t in order:
        lines = (t or "").split("\n")
        for k in range(max(len(lines) - window, 0) + 1):
            run = tuple(lines[k : k + window])
            if any(line.strip(" ") for line in run) and first.setdefault(run, (i, k)) != (i, k):
                covered.setdefault(i, set()).update(range(k, min(k + window, len(lines))))
    return [
        (i, t if i not in covered else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in covered[i]), len(covered.get(i, ())))
        for i, t in texts
    ]


def test_matches_a_plain_scan(spark):
    draws = random.Random(2)
    texts = odd([(k, "\n".join(draws.choice("abcd") * 3 for _ in range(draws.randint(1, 12)))) for k in range(80)])
    docs = documents(spark, texts)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert plain(got.select("doc_id", "text", "removed_lines").collect()) == plain(_brute(texts))
    assert got.where("removed_lines > 0").count() > 20


def test_long_passage_goes_whole_and_clean_texts_stay(spark):
    passage = "\n".join(f"line {k}" for k in range(6))
    docs = documents(spark, [(2, f"own\n{passage}\nlast"), (1, passage), (3, "x\ny\nz"), (4, "\n\n\n\n"), (5, "\n\n\n\n")])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: passage, 2: "own\nlast", 3: "x\ny\nz", 4: "\n\n\n\n", 5: "\n\n\n\n"}


def test_copies_of_short_texts_go(spark):
    docs = documents(spark, [(1, "one line"), (2, "one line"), (3, "a\nb"), (4, "a\nb"), (5, "a\nb\nc"), (6, "a"), (7, ""), (8, "")])
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: ("one line", 0), 2: ("", 1), 3: ("a\nb", 0), 4: ("", 2), 5: ("a\nb\nc", 0), 6: ("a", 0), 7: ("", 0), 8: ("", 0)}


def test_no_rows(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [(1, "x")]).limit(0)).count() == 0
