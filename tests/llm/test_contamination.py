from __future__ import annotations

import random
import re

from ledgercheck.llm import contamination

from .rows import documents, odd, plain


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute(texts, items, window=10):
    runs = {}
    for item, text in items:
        words = _words(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            runs.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    out = []
    for i, text in texts:
        words, hit, found = _words(text), set(), set()
        for size in {len(r) for r in runs}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in runs:
                    found |= runs[tuple(words[k : k + size])]
                    hit |= set(range(k, k + size))
        out.append((i, len(words), len(hit), len(found), sorted(found), bool(hit)))
    return out


def test_matches_a_plain_search(spark):
    draws = random.Random(3)
    vocabulary = [f"v{k}" for k in range(30)] + ["É", "é"]
    passage = [" ".join(draws.choices(vocabulary, k=n)) for n in (1, 2, 9, 10, 11, 25, 40)]
    items = [*enumerate(passage), (50, None), (51, "..."), (52, "the " * 12), (53, passage[5]), (53, "another edition"), (54, "v1 unseen")]
    texts = odd([(k, " ".join([*draws.choices(vocabulary, k=draws.randint(0, 20)), *draws.choice(passage).upper().split()[: draws.randint(5, 40)],
                               *draws.choices(vocabulary, k=5)])) for k in range(60)] + [(80, "the " * 30), (81, passage[6] + " " + passage[6])])
    found = contamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = found.select("doc_id", "n_words", "n_hit", "n_items", "items", "contaminated").collect()
    assert plain(got) == plain(_brute(texts, items))
    assert found.where("n_near < n_items").count() == 0


def test_near_matches_tolerate_inserted_words(spark):
    item = " ".join(f"r{k}" for k in range(14))
    broken = " ".join(f"r{k}" + " um" * (k % 5 == 4) for k in range(14))
    texts = [(1, broken), (2, item), (3, "r1 alone"), (4, " ".join(f"r{k}" + " x" * 40 for k in range(14)))]
    found = contamination.find_contamination(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: (r.n_items, r.n_near) for r in found.collect()} == {1: (0, 1), 2: (1, 1), 3: (0, 0), 4: (0, 0)}


def test_near_matches_of_short_items_and_unseen_words(spark):
    items = [(1, "a1 a2 a3 a4 a5"), (2, " ".join(f"b{k} unseen{k}" for k in range(12))), (3, "c1 unseen c2"), (4, "d d d d1 d2"),
             (5, " ".join(f"e{k}" if k in (8, 9) else f"f{k}" for k in range(18)))]
    texts = [(1, "a1 a2 um a3 a4 a5"), (2, " ".join(f"b{k} other" for k in range(12))), (3, "c1 c2"), (4, "d"), (5, "a1 a2"), (6, "d1 d2 c1"),
             (7, " ".join(f"e{k}" if k in (8, 9) else f"f{k}" + " um" * (k % 6 == 5) for k in range(18))), (8, "f0 " * 9 + "f1 " * 9 + "f2 " * 9)]
    found = contamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_items, r.n_near) for r in found.collect()} == {
        1: (0, 1), 2: (0, 1), 3: (0, 1), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (0, 1), 8: (0, 0),
    }


def test_items_without_an_id_are_searched(spark):
    passage, other = (" ".join(f"{c}{k}" for k in range(12)) for c in "rs")
    items = spark.createDataFrame([(None, passage), (None, other), (1, passage)], "item_id long, text string")
    docs = documents(spark, [(1, f"a {passage}"), (2, f"{other} b"), (3, "clean"), (4, other.replace("s6", "s6 um"))])
    found = contamination.find_contamination(docs, items).collect()
    assert {r.doc_id: (r.n_hit, r.n_items, r["items"], r.n_near) for r in found} == {
        1: (12, 2, ["1", None], 2), 2: (12, 1, [None], 1), 3: (0, 0, [], 0), 4: (0, 0, [], 1),
    }
    assert sorted(r.doc_id for r in contamination.drop_contaminated(docs, items).collect()) == [3, 4]


def test_dropping_keeps_columns_and_clean_rows(spark):
    item = " ".join(f"r{k}" for k in range(12))
    docs = documents(spark, [(1, "clean"), (2, f"a {item}"), (None, item), (None, "clean too"), (3, None)])
    kept = contamination.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean", "clean too"]


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = documents(spark, [(1, "a b")])
    assert contamination.find_contamination(docs.limit(0), items).count() == 0
    assert [r.contaminated for r in contamination.find_contamination(docs, items.limit(0)).collect()] == [False]
