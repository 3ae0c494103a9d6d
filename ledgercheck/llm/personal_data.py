"""Personal data in texts: e-mail and IP addresses, card and phone numbers, secrets.

Plainly written items are found by pattern. What is written otherwise ("jo (at)
example dot com", a phone number without a plus), and keys, tokens and passwords,
are proposed by generous patterns and decided by boosted trees.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Trees, fit_trees
from .personal_examples import labelled_examples

PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "secret")
PRECISION = 0.98
CONTEXT = 40
SPANS_AT_ONCE = 10_000
ROWS_AT_ONCE = 256  # of an Arrow batch, which may hold thousands of long texts

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_PARTS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELT_DOT = re.compile(r"(?i)[(\[{ ]dot[)\]} ]|[(\[{ ]at[)\]}]|[(\[{]at[)\]} ]| at (?=[a-z0-9-]{1,63}\.[a-z]{2})")
SPELT_EMAIL = re.compile(
    r"(?i)[a-z0-9][a-z0-9._%+-]{0,63} ?(?:@|[(\[{] ?at ?[)\]}]| at ) ?[a-z0-9-]{1,63}(?: ?(?:\.|[(\[{] ?dot ?[)\]}]| dot ) ?[a-z0-9-]{2,24}){1,4}"
)
NUMBER = re.compile(r"(?<![\w.+])\(?[0-9](?:[ ()./\[\]-]{0,3}[0-9]){6,24}(?!\w)")
LONG_CODE = re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+")
ASSIGNED = re.compile(r"""(?i)(?:pass(?:word|wd|phrase|wort)|pwd|secret|token|key|contraseña|mot de passe)["']?(?: is | ?[:=] ?)["']?([^\s"',;]{6,200})""")
HINTS = tuple(re.compile(rf"(?i)\b(?:{words})\b") for words in (
    "e?-?mail|contact|write|adresse|correo|courriel", "ip|host|server|address|node|client", "card|visa|credit|pay|karte|tarjeta|carte",
    "tel|phone|call|fax|mobile|cell|ring|whatsapp|telefon|teléfono|téléphone", "order|invoice|isbn|id|no|number|ref|version|page|pages|date|code|item",
    r"\w*(?:pass(?:word|wd|phrase|wort)|pwd|secret|token|key|bearer|auth)\w*|contraseña|mot de passe", r"\w*(?:commit|sha\d*|md5|checksum|hash|digest|uuid|etag|file|path|url)\w*",
))


class Detector(NamedTuple):
    """Boosted trees with a threshold for each kind."""

    trees: Trees
    thresholds: tuple[float, ...]


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of plainly written items; each kind's do not overlap."""
    found, done, at_before = [], 0, 0
    for m in AT_DOMAIN.finditer(text) if "@" in text else ():
        low = max(done, at_before)
        name = text[low : m.start()]
        start = low + len(name.rstrip(LOCAL_PART))
        at_before = m.start() + 1
        if start < m.start():
            found.append((start, 0, m.end()))
            done = m.end()
    for m in FOUR_PARTS.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD_DIGITS.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PLUS_NUMBER.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Spans that might be personal data; they overlap, and most are not."""
    found = set()
    for hint in SPELT_DOT.finditer(text):
        low = max(0, hint.start() - 2 * CONTEXT)
        for m in SPELT_EMAIL.finditer(text, low, hint.end() + 2 * CONTEXT):
            found.add((m.start(), 0, m.end()))
    for m in NUMBER.finditer(text):
        n = sum(map(str.isdigit, m[0]))
        parts = re.findall("[0-9]+", m[0])
        if len(parts) == 4 and max(map(len, parts)) <= 3:
            found.add((m.start(), 1, m.end()))
        if n >= 12:
            found.add((m.start(), 2, m.end()))
        if n <= 15:
            found.add((m.start(), 3, m.end()))
    for m in LONG_CODE.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            found.add((m.start(), 4, m.end()))
    for m in ASSIGNED.finditer(text):
        found.add((m.start(1), 4, m.end(1)))
    return sorted(found)


def describe(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format and context features of a proposed span."""
    start, kind, end = span
    body, before = text[start:end], text[max(0, start - CONTEXT) : start]
    parts = re.findall("[0-9]+", body)
    digits = "".join(parts)
    lengths = [*map(len, parts), 0, 0, 0, 0]
    return [
        *(kind == k for k in range(len(KINDS))), len(digits), len(parts), *lengths[:4], max(lengths),
        bool(digits) and luhn(digits), bool(parts) and len(parts) == 4 and all(int(p[:9]) <= 255 for p in parts),
        body.count("-"), body.count("."), body.count(" "), body.count("/"), body.count("("), body.count("["), digits[:1] == "0",
        len(re.findall(r"(?i)[(\[{]", body)), len(re.findall(r"(?i)\bdot\b|\.", body)), bool(re.search(r"(?i) (at|dot) ", body)),
        len(body), len(set(body[:40])), sum(map(str.isupper, body)), len(re.findall("[G-Zg-z]", body)), body.count("_"), before.rstrip()[-1:] in "\"'=:",
        *(bool(h.search(before)) for h in HINTS), text[end : end + 1].isalnum(), before[-1:] in "$€£#",
    ]


def fit_detector(examples: int = 6000, precision: float = PRECISION) -> Detector:
    """Train on generated sentences; set each kind's threshold on unseen ones.

    A threshold is the lowest that keeps ``precision`` on the fourth of the
    examples that the trees have not seen.
    """
    rows, truth, kinds = [], [], []
    for text, (low, high), kind in labelled_examples(examples):
        for span in proposals(text):
            right = kind == KINDS[span[1]] and abs(span[0] - low) <= 1 and abs(span[2] - high) <= 1
            rows.append(describe(text, span))
            truth.append(right)
            kinds.append(span[1])
    x, y, kinds = np.array(rows, float), np.array(truth, float), np.array(kinds)
    unseen = np.arange(len(y)) % 4 == 0
    trees = fit_trees(x[~unseen], y[~unseen])
    chance = trees.chance(x[unseen])
    thresholds = []
    for k in range(len(KINDS)):
        of_kind = kinds[unseen] == k
        order = np.argsort(-chance[of_kind])
        right = np.cumsum(y[unseen][of_kind][order]) / np.arange(1, of_kind.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds.append(max(0.5, float(chance[of_kind][order][good[-1]])) if len(good) else 1.1)
    return Detector(trees, tuple(thresholds))


def find_spans(texts: list[str], detector: Detector) -> list[tuple[list, list]]:
    """For each text its plain spans, and those that the trees add beside them."""
    plain = [plain_spans(t) for t in texts]
    taken = [_joined(spans) for spans in plain]
    asked = [(row, span) for row, text in enumerate(texts) for span in proposals(text) if not _touches(span, taken[row])]
    added: list[list] = [[] for _ in texts]
    if asked:
        chance = np.concatenate([
            detector.trees.chance(np.array([describe(texts[row], span) for row, span in asked[low : low + SPANS_AT_ONCE]], float))
            for low in range(0, len(asked), SPANS_AT_ONCE)
        ])
        for p, (row, span) in sorted(zip(chance.tolist(), asked), key=lambda x: (-x[0], x[1])):
            if p >= detector.thresholds[span[1]] and not _touches(span, taken[row]):
                added[row].append(span)
                insort(taken[row], (span[0], span[2]))
    return list(zip(plain, map(sorted, added)))


def _joined(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What sorted spans cover, as ranges that do not overlap."""
    found: list[tuple[int, int]] = []
    for start, _, end in spans:
        if found and start < found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


def _touches(span: tuple[int, int, int], taken: list[tuple[int, int]]) -> bool:
    before = bisect_left(taken, (span[2],)) - 1
    return before >= 0 and taken[before][1] > span[0]


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Replace each span, or run of overlapping ones, by its kind in brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, detector: Detector, redacted: bool = False) -> DataFrame:
    """Personal data of each whole text, one row per input row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the plainly written
    items, ``n_secret`` keys, tokens and passwords, ``n_spans`` everything found. ``spans`` lists all spans as ``kind:start:end`` in code points, by
    start; ``base_sha256`` is the digest of that list for the plain ones alone.
    ``redacted`` adds the text with every span replaced. Null texts count as
    empty, other columns are ignored, equal rows give equal rows.
    """

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(low, ROWS_AT_ONCE) for b in batches for low in range(0, len(b), ROWS_AT_ONCE)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = find_spans(texts, detector)
            counts = np.array([[sum(k == kind for _, k, _ in plain) for kind in range(len(PLAIN_KINDS))] for plain, _ in found], np.int64)
            columns = {"doc_id": batch.column(0)}
            columns |= {f"n_{kind}": pa.array(n) for kind, n in zip(PLAIN_KINDS, counts.reshape(-1, len(PLAIN_KINDS)).T)}
            columns["base_sha256"] = pa.array([sha256(listed(plain).encode()).hexdigest() for plain, _ in found], pa.string())
            columns["spans"] = pa.array([listed(sorted(plain + added)) for plain, added in found], pa.string())
            columns["n_secret"] = pa.array([sum(k == 4 for _, k, _ in added) for _, added in found], pa.int64())
            columns["n_spans"] = pa.array([len(plain) + len(added) for plain, added in found], pa.int64())
            if redacted:
                columns["redacted"] = pa.array([redact(t, sorted(a + b)) for t, (a, b) in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_secret long, n_spans long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema + ", redacted string" * redacted)
