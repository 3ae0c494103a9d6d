"""The main text of web pages, by a conditional random field over text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .page_examples import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template iframe svg textarea".split())
CLOSES_ITSELF = {t: {t} for t in ("li", "option", "tr")} | {t: {"td", "th"} for t in ("td", "th")} | {t: {"dd", "dt"} for t in ("dd", "dt")}
ENDS_PARAGRAPH = BLOCKS - {"button", "label", "option", "legend", "caption"}

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>")
NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
REGIONS = (
    ("menu", r"nav|menu|breadcrumb|toolbar|tabs?|pagination|pager"), ("header", r"header|masthead|banner|topbar|logo|branding"),
    ("footer", r"footer|copyright|colophon|legal"), ("aside", r"aside|sidebar|widget|related|recommend\w*|more|complementary|trending"),
    ("advert", r"ads?|advert\w*|sponsor\w*|promo\w*|banner-ad"), ("notice", r"cookies?|consent|notice|alert|popup|modal|gdpr|paywall|overlay"),
    ("form", r"form|search|login|signup|newsletter|subscribe\w*"), ("comment", r"comments?|repl(?:y|ies)|discussion|disqus|respond|responses"),
    ("share", r"share|social|follow|tags?|meta|byline"), ("content", r"content|article|post|entry|story|main|text|body|prose"),
)
REGION_WORDS = [(k, re.compile(rf"(?i)(?:^|[\s_-])(?:{words})(?=$|[\s_-])")) for k, (_, words) in enumerate(REGIONS)]
REGION_TAGS = {"nav": 0, "menu": 0, "header": 1, "footer": 2, "aside": 3, "form": 6, "fieldset": 6, "article": 9, "main": 9}
OWN_TAGS = ("p", "li", "h1", "h2", "h3", "td", "title", "blockquote", "pre", "div", "button", "label", "figcaption", "dd")

N_REGIONS, N_TAGS = len(REGIONS), len(OWN_TAGS)
FEATURES = 2 * N_REGIONS + N_TAGS + 1 + 16
PRIOR_OF = {tag: 2 * N_REGIONS + k for k, tag in enumerate(OWN_TAGS)}


class Block(NamedTuple):
    text: str
    features: tuple[int, ...]


class _Open(NamedTuple):
    """An open element: what its descendants inherit."""

    tag: str
    regions: frozenset[int]
    nearest: int
    block: str
    link: bool


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order, each with the numbers of its active features."""
    found: list[Block] = []
    stack = [_Open("", frozenset(), -1, "body", False)]
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked = 0

    def finish() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, _features(text, stack[-1], linked)))
            parts.clear()
            linked = 0

    def close(tag: str) -> None:
        if open_tags.get(tag):
            if tag in BLOCKS:
                finish()
            while True:
                gone = stack.pop().tag
                open_tags[gone] -= 1
                if gone == tag:
                    return

    at, size = 0, len(html)
    while at < size:
        low = html.find("<", at)
        low = size if low < 0 else low
        if low > at:
            parts.append(html[at:low])
            if stack[-1].link:
                linked += low - at
        if low == size:
            break
        if html.startswith("<!--", low):
            end = html.find("-->", low + 4)
            at = size if end < 0 else end + 3
            continue
        if html[low + 1 : low + 2] in ("!", "?"):
            end = html.find(">", low)
            at = size if end < 0 else end + 1
            continue
        m = TAG.match(html, low)
        if not m:
            parts.append("<")
            at = low + 1
            continue
        at = m.end()
        tag = m[2].lower()
        if m[1]:
            close(tag)
            continue
        if tag == "svg" and m[3].endswith("/"):  # closes itself
            continue
        if tag in HIDDEN:
            end = re.compile(rf"(?i)</{tag}[^>]*>").search(html, at)
            at = end.end() if end else size
            continue
        if tag in BLOCKS:
            finish()
            if tag in ENDS_PARAGRAPH and stack[-1].block == "p":
                close("p")
            if tag in CLOSES_ITSELF and stack[-1].block in CLOSES_ITSELF[tag]:
                close(stack[-1].block)
        elif tag == "br":
            parts.append(" ")
        if tag not in VOID:
            stack.append(_opened(tag, m[3], stack[-1]))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    finish()
    return found


def _opened(tag: str, attributes: str, parent: _Open) -> _Open:
    own = [REGION_TAGS[tag]] if tag in REGION_TAGS else []
    if "=" in attributes and tag not in ("html", "body"):
        names = " ".join(map("".join, NAMES.findall(attributes)))
        if names:
            own += [k for k, words in REGION_WORDS if words.search(names)]
    regions = parent.regions.union(own) if own else parent.regions
    return _Open(tag, regions, min(own) if own else parent.nearest, tag if tag in BLOCKS else parent.block, parent.link or tag == "a")


def _features(text: str, inside: _Open, linked: int) -> tuple[int, ...]:
    at = 2 * N_REGIONS + N_TAGS
    words = text.count(" ") + 1
    active = list(inside.regions)
    if inside.nearest >= 0:
        active.append(N_REGIONS + inside.nearest)
    active.append(PRIOR_OF.get(inside.block, at))
    active.append(at + 1 + min(6, words.bit_length() - 1))
    if linked:
        active.append(at + 8 + (2 * linked > len(text)))
    if text[-1] in ".!?…":
        active.append(at + 10)
    if "©" in text or "|" in text or "·" in text:
        active.append(at + 11)
    if inside.regions and 9 in inside.regions and inside.nearest != 9:
        active.append(at + 12)
    if not inside.regions:
        active.append(at + 13)
    return tuple(active)


class Field(NamedTuple):
    """A linear chain over blocks with the states 0, boilerplate, and 1, main text."""

    state: np.ndarray  # weight of each feature for state 1
    moves: np.ndarray  # (2, 2): from, to
    first: float

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest sequence of states, by Viterbi."""
        if not blocks:
            return []
        state, ((stay, enter), (leave, go_on)) = self.state.tolist(), self.moves.tolist()
        out, main, came = 0.0, self.first + sum(state[f] for f in blocks[0].features), []
        for block in blocks[1:]:
            came.append((main + leave > out + stay, main + go_on > out + enter))
            out, main = max(out + stay, main + leave), max(out + enter, main + go_on) + sum(state[f] for f in block.features)
        states = [main > out]
        for from_main in reversed(came):
            states.append(from_main[states[-1]])
        return states[::-1]


def fit_field(pages: int = 250, steps: int = 80, rate: float = 0.15, decay: float = 1e-3) -> Field:
    """Train on labelled pages by the exact gradient of the likelihood (forward-backward)."""
    read = [([b for b in blocks_of(html)], main) for html, main in labelled_pages(pages)]
    read = [(blocks, main) for blocks, main in read if blocks]
    longest = max(len(b) for b, _ in read)
    x = np.zeros((len(read), longest, FEATURES))
    y, there = np.zeros((len(read), longest), int), np.zeros((len(read), longest), bool)
    for n, (blocks, main) in enumerate(read):
        for t, block in enumerate(blocks):
            x[n, t, list(block.features)] = 1
            y[n, t], there[n, t] = block.text in main, True
    values = np.zeros(FEATURES + 5)
    first, second = np.zeros_like(values), np.zeros_like(values)
    both = there[:, 1:] & there[:, :-1]
    seen = np.r_[(x * (y * there)[:, :, None]).sum((0, 1)), *(((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for a in (0, 1) for b in (0, 1)), y[:, 0].sum()]
    for step in range(1, steps + 1):
        raw = x @ values[:FEATURES]
        moves = values[FEATURES : FEATURES + 4].reshape(2, 2)
        emit = np.stack([np.zeros_like(raw), raw], axis=2)
        emit[:, 0, 1] += values[-1]
        ahead, back = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            step_in = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + emit[:, t]
            ahead[:, t] = np.where(there[:, t, None], step_in, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step_out = np.logaddexp.reduce(moves + (emit[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(there[:, t + 1, None], step_out, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None]) * there
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (emit + back)[:, 1:, None, :] - total[:, None, None, None]) * both[:, :, None, None]
        expected = np.r_[(x * main[:, :, None]).sum((0, 1)), pairs.sum((0, 1)).ravel(), main[:, 0].sum()]
        slope = (expected - seen) / len(read) + decay * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Field(values[:FEATURES], values[FEATURES : FEATURES + 4].reshape(2, 2), float(values[-1]))


def main_text(html: str | None, field: Field) -> str:
    """The blocks decoded as main text, one per line."""
    blocks = blocks_of(html or "")
    return "\n".join(block.text for block, main in zip(blocks, field.decode(blocks)) if main)


def extract_main_text(pages: DataFrame, field: Field) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page.

    Null, empty and text-free pages give an empty text. Character references
    are decoded and white space within a block becomes one space. Other
    columns are ignored; equal rows give equal rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html, field) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    read = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return read.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
