from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

from ledgercheck.llm import exact_dedup, simhash
from ledgercheck.llm.components import connected_components

from .rows import documents, odd, plain


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups_match_a_plain_grouping(spark):
    texts = odd([(k, random.Random(k % 5).choice(["a b", "A b", "É", "é", "c"])) for k in range(60)])
    groups = defaultdict(list)
    for i, t in texts:
        groups[_lower(t)].append(i)
    want = []
    for i, t in texts:
        known = [x for x in groups[_lower(t)] if x is not None]
        keep = max(known) if known else None
        want.append((i, keep, len(groups[_lower(t)]), i == keep, hashlib.sha256(_lower(t).encode()).hexdigest()))
    assert plain(exact_dedup.exact_duplicates(documents(spark, texts)).collect()) == plain(want)


def test_exact_groups_compare_texts_when_digests_clash(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: bytes([len(text) % 2]))
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "A"), (4, "cc"), (5, "ccc")])
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 1), 5: (5, 1)}


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, radius):
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [find(k) for k in range(len(prints))]


def test_near_duplicates_match_all_pairs(spark):
    draws = random.Random(1)
    words = [f"w{k}" for k in range(40)]
    texts = []
    for k in range(60):
        text = [draws.choice(words) for _ in range(draws.choice((2, 30, 300)))]
        for copy in range(3):
            changed = list(text)
            if copy:
                changed[draws.randrange(len(text))] = "new"
            texts.append((3 * k + copy, " ".join(changed)))
    texts = odd(texts)
    prints = [_fingerprint(t) for _, t in texts]
    roots = _groups(prints, 3)
    lowest = defaultdict(list)
    for (i, _), r in zip(texts, roots):
        lowest[r] += [i] * (i is not None)
    want = [(i, int(np.uint64(p).astype(np.int64)), min(lowest[r], default=None)) for (i, _), p, r in zip(texts, prints, roots)]
    assert max(Counter(roots).values()) > 2
    docs = documents(spark, texts)
    assert plain(simhash.near_duplicates(docs).collect()) == plain(want)
    # Tiny blocks force crowded keys to be split into chunks.
    assert plain(simhash.near_duplicates(docs, block=2).collect()) == plain(want)


def test_bit_sliced_comparison_matches_bit_counts():
    draws = np.random.default_rng(0)
    centres = draws.integers(0, 1 << 63, 9, dtype=np.uint64)
    prints = np.repeat(centres, 40) ^ (np.uint64(1) << draws.integers(0, 64, 360, dtype=np.uint64))
    blocks = np.sort(draws.integers(0, 5, 360))
    for radius in range(6):
        got = {(int(a), int(b)) for part in simhash.near_pairs(prints, blocks, radius) for a, b in zip(*part)}
        want = {(a, b) for a in range(360) for b in range(360)
                if a != b and blocks[a] == blocks[b] and int(prints[a] ^ prints[b]).bit_count() <= radius}
        assert got == want


def test_keep_one_keeps_columns_and_unrelated_documents(spark):
    same = " ".join(f"w{k}" for k in range(50))
    docs = documents(spark, [(7, same), (3, same), (5, "something else entirely here"), (None, same)])
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "5", "None"]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)} | {200: 199}


def test_empty_tables(spark):
    docs = documents(spark, [(1, "x")]).limit(0)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
