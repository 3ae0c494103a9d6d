from __future__ import annotations

import random
import re
import time
from hashlib import sha256

import pytest

from ledgercheck.llm import personal_data as pd

from .rows import documents, odd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in text.split("."))
            or kind == "card" and 12 <= len(digits) <= 19 and pd.luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15)


def _brute(text):
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if _valid(kind, m[0]))


@pytest.fixture(scope="module")
def detector():
    return pd.fit_detector()


def test_plain_items_match_the_patterns():
    draws = random.Random(4)
    # Random strings, made to come close to the patterns.
    for _ in range(20_000):
        text = "".join(draws.choices("ab@@..1234567890+- ()\n", k=50))
        assert pd.plain_spans(text) == _brute(text)
    assert pd.plain_spans("pay 4111 1111 1111 1111, ask jo@mail.example.com") == [(4, 2, 23), (29, 0, 48)]


def test_trees_add_other_ways_of_writing(detector):
    # Made-up addresses and numbers.
    for text, kind in (("please call (555) 123-4567 today", "phone"), ("write to jo (at) example (dot) com", "email"), ("visa 4111.1111.1111.1111 ok", "card"),
                       ("please write to jane at example.com soon", "email"), ('use token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here', "secret"),
                       ("the password: tr0ub4dor&3x works", "secret")):
        [(plain, added)] = pd.find_spans([text], detector)
        assert not plain and [pd.KINDS[k] for _, k, _ in added] == [kind]
    for text in ("on 2024-01-15 we met", "pages 1990-2004", "isbn 978-3-16-148410-0", "one dot two dot three", "we met at noon", "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "see chapter-one-introduction-2019-edition"):
        assert pd.find_spans([text], detector) == [([], [])]


def test_very_long_runs_do_not_stall(detector):
    for text in ("a" * 300_000, "1" * 100_000, "@" * 100_000, "+1 " * 50_000):
        pd.find_spans([text], detector)


def test_time_grows_with_the_text(detector):
    text = " ".join(f"10.{k % 250}.{k % 199}.1" for k in range(200_000))  # made-up addresses
    start = time.perf_counter()
    [(plain, added)] = pd.find_spans([text], detector)
    assert len(plain) == 200_000 and not added and time.perf_counter() - start < 60


def test_rows_and_redaction(spark, detector):
    text = "É jo@x.example.com and 10.0.0.1 or +1 (555) 123-4567"  # made up
    texts = odd([(1, text)])
    rows = {(r.doc_id, r.redacted): r for r in pd.find_personal_data(documents(spark, texts), detector, redacted=True).collect()}
    r = rows[1, "É [email] and [ip] or [phone]"]
    spans = ",".join(f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in _brute(text))
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 0, 1)
    assert r.spans == spans and r.base_sha256 == sha256(spans.encode()).hexdigest()
    assert pd.find_personal_data(documents(spark, texts), detector).count() == len(texts)
    assert pd.find_personal_data(documents(spark, texts).limit(0), detector).count() == 0
