"""Encoding text into subword pieces and back, with SentencePiece models."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
CACHED_CHUNKS = 200_000
ROWS_AT_ONCE = 256  # of an Arrow batch, which may hold thousands of long texts
# Ways to cut a text into chunks, finest first: at spaces and where letters meet other characters, at spaces, not at all.
CHUNKS = (
    rf"{SPACE}*(?:[^\W\d_¹²³¼½¾]+|(?:[^\w{SPACE}]+|[\d_¹²³¼½¾]+)++)|{SPACE}+",
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",
    "(?s:.+)",
)


class Model(NamedTuple):
    """What encoding and decoding need of a model file."""

    merges: bool  # pieces are built by ranked merges (BPE), not chosen by likelihood
    pieces: tuple[tuple[str, float, int], ...]  # text, score, type; the place is the id
    dummy_prefix: bool
    halves: tuple[tuple[int, tuple[int, int]], ...]  # merged pieces, with the two that each comes from


def load_model(path: str | None = None) -> Model:
    """Read a model file; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    Models that rewrite the text before encoding are refused.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    normal, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces or kind not in (1, 2):
        raise ValueError("only unigram and BPE models that keep the text as it is can be used")
    pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
    halves = tuple(_halves(pieces).items()) if kind == 2 else ()
    return Model(kind == 2, tuple(pieces), normal.add_dummy_prefix, halves)


def _halves(pieces: list[tuple[str, float, int]]) -> dict[int, tuple[int, int]]:
    """The last merge on the way to each piece; pieces that merging never yields are left out."""
    ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = {}
    for piece, i in ids.items():
        parts = list(piece)
        while len(parts) > 2:
            ranked = [(-pieces[ids[a + b]][1], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
            if not ranked:
                break
            k = min(ranked)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2 and all(p in ids for p in parts):
            found[i] = (ids[parts[0]], ids[parts[1]])
    return found


class Encoder(dict):
    """Maps a chunk of text to its ids, packed as 32-bit integers.

    An Aho-Corasick automaton over all pieces reads a chunk once. At each
    position its output links name the pieces that end there, and each one
    extends the best segmentation that ends where it begins. Under a unigram
    model the highest sum of scores wins. Under a BPE model the only extension
    that survives is the one whose seam no earlier merge would have crossed,
    which gives the ids that merging pair by pair gives.

    A text is cut where no piece of the model can lie across the cut, so chunks
    are independent and results are kept.
    """

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.merges, self.halves = model.merges, dict(model.halves)
        self.texts, self.scores, kinds = map(list, zip(*model.pieces))
        self.unknown = kinds.index(UNKNOWN)
        self.bytes = {int(self.texts[i][3:5], 16): i for i, kind in enumerate(kinds) if kind == BYTE}
        self.ids = {self.texts[i]: i for i, kind in enumerate(kinds) if kind in (NORMAL, USER_DEFINED)}
        self.letters = {p for p in self.ids if len(p) == 1}
        self.unseen = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.seams: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if not self.merges or len(piece) == 1 or i in self.halves:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.chunks = re.compile(next(c for c in CHUNKS if all(re.fullmatch(c, p) for p in self.ids) or c == CHUNKS[-1])).findall

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = self[chunk] = array("i", self._segment(chunk)).tobytes()
        return ids

    def _segment(self, chunk: str) -> list[int]:
        """Encode stretches of known characters; each unknown one stands alone."""
        if self.letters.issuperset(chunk):
            return self._best_path(chunk)
        found: list[int] = []
        for known, part in groupby(chunk, self.letters.__contains__):
            text = "".join(part)
            if known:
                found += self._best_path(text)
            else:
                found += [self.bytes[b] for b in text.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown] * len(text)
        return found

    def _best_path(self, text: str) -> list[int]:
        size = len(text)
        last, begin = [-1] * (size + 1), [0] * (size + 1)
        if self.merges:
            seams = self.seams
            for end, (piece, length) in self.automaton.iter(text):
                end += 1
                if last[end] < 0:  # only one extension of a position holds
                    before = end - length
                    if before:
                        seam = (last[before], piece)
                        holds = seams.get(seam)
                        if holds is None:
                            holds = self._seam_holds(*seam)
                        if not holds:
                            continue
                    last[end], begin[end] = piece, before
        else:
            scores, best = self.scores, [0.0] + [float("-inf")] * size
            for end, (piece, length) in self.automaton.iter(text):
                end += 1
                total = best[end - length] + scores[piece]
                if total > best[end]:
                    best[end], last[end], begin[end] = total, piece, end - length
        found = []
        while size:
            found.append(last[size])
            size = begin[size]
        return found[::-1]

    def _seam_holds(self, left: int, right: int) -> bool:
        """Whether the two pieces, side by side, are what merging ends with.

        Goes back in time from the seam: the piece on either side that was
        merged last is taken apart again, and the two that then touched must
        not have had a merge of their own that came first. Among equal scores
        the leftmost merge comes first.
        """
        texts, scores, halves, ids = self.texts, self.scores, self.halves, self.ids
        a, b, until, ties, holds = left, right, float("-inf"), True, True
        while True:
            joined = ids.get(texts[a] + texts[b])
            if joined is not None and (scores[joined] > until or ties and scores[joined] == until):
                holds = False
                break
            split_a, split_b = halves.get(a), halves.get(b)
            if split_b and (not split_a or scores[b] <= scores[a]):
                until, ties, b = scores[b], True, split_b[0]
            elif split_a:
                until, ties, a = scores[a], False, split_a[1]
            else:
                break
        if len(self.seams) >= 4 * CACHED_CHUNKS:
            self.seams.clear()
        self.seams[left, right] = holds
        return holds


def encode(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text, as the model's own library gives them.

    Null and empty texts have no ids. Characters that no piece covers become
    their UTF-8 bytes if the model has byte pieces, else the unknown id. Other
    columns are ignored; equal rows give equal rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        prefix = SPACE if model.dummy_prefix else ""
        for batch in _parts(batches):
            packed = [
                b"".join(map(encoder.__getitem__, encoder.chunks(prefix + text.replace(" ", SPACE)))) if text else b""
                for text in batch.column(1).to_pylist()
            ]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: Model) -> DataFrame:
    """Add ``decoded`` to rows with ``doc_id`` and ``ids``: the text the ids spell.

    The inverse of :func:`encode`, except that a literal U+2581 comes back as a
    space, the character it stands for in the model. Null ids count as none.
    """

    spelt = [
        bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() if kind in (NORMAL, USER_DEFINED)
        else " ⁇ ".encode() if kind == UNKNOWN else b""
        for p, _, kind in model.pieces
    ]
    # In hexadecimal, for a piece can be a single byte of a character.
    table = F.split(F.lit(",".join(s.hex() for s in spelt)), ",")
    joined = F.array_join(F.transform(F.coalesce("ids", F.array().cast("array<int>")), lambda i: table[i]), "")
    text = F.make_valid_utf8(F.unhex(joined).cast("string"))
    if model.dummy_prefix:
        text = F.regexp_replace(text, r"\A ", "")
    return encoded.select("doc_id", "ids", text.alias("decoded"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(low, ROWS_AT_ONCE)
