from __future__ import annotations

import os
import random
import subprocess
import sys

import numpy as np
import pytest
import sentencepiece
from pyspark import cloudpickle
from sentencepiece import sentencepiece_model_pb2

from ledgercheck.llm import pieces

from .rows import documents, odd

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    draws = random.Random(5)
    letters = " ab theTHe\n\t,.é中日本語1234$%  🎉xin"
    return [t for _, t in odd() if t] + ["".join(draws.choices(letters, k=draws.randint(1, 60))) for _ in range(4000)] + [
        " " * k + "the" for k in range(40)] + ["a" * k for k in range(1, 60)]


def _encode(encoder, text):
    return np.frombuffer(b"".join(encoder[c] for c in encoder.chunks(pieces.SPACE + text.replace(" ", pieces.SPACE))), np.int32).tolist()


def test_ids_are_the_librarys():
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    encoder = pieces.Encoder(pieces.load_model(PATH))
    for text in _texts():
        assert _encode(encoder, text) == library.encode(text)


def test_unigram_models_take_the_likeliest_pieces(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(PATH, "rb").read())
    proto.trainer_spec.model_type = 1
    draws = random.Random(6)
    for piece in proto.pieces:
        if piece.type == 1:  # random likelihoods; no two segmentations tie
            piece.score = -draws.uniform(5, 15)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    encoder = pieces.Encoder(pieces.load_model(str(path)))
    for text in _texts():
        if len(text) < 100:
            got, want = _encode(encoder, text), library.encode(text)
            # The same pieces in another order are equally likely.
            assert got == want or sorted(got) == sorted(want)


def test_round_trip_of_odd_rows(spark):
    texts = odd()
    model = pieces.load_model(PATH)
    rows = pieces.decode(pieces.encode(documents(spark, texts), model), model).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in rows) == sorted((str(i), t or "") for i, t in texts)
    assert all(r.ids == [] for r in rows if not r.decoded)


def test_decoding_needs_no_python_worker(spark):
    model = pieces.load_model(PATH)
    single = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(model.pieces) if kind == pieces.BYTE}
    # Made-up ids: a whole character, and bytes that are none.
    texts = ["é".encode(), b" a\xc3", b"\xe9\x9b", b"\xf0\x9fb\xff", b"  ", b""]
    encoded = spark.createDataFrame(
        [(k, [single[b] for b in text]) for k, text in enumerate(texts)] + [(len(texts), None)], "doc_id long, ids array<int>")
    decoded = pieces.decode(encoded, model)
    got = {r.doc_id: r.decoded for r in decoded.collect()}
    assert got == {k: text.decode("utf-8", "replace").removeprefix(" ") for k, text in enumerate([*texts, b""])}
    # Beside the encoder's worker, a second one for each task would take as much memory again.
    assert "MapInArrow" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_models_that_rewrite_texts_are_refused(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(PATH, "rb").read())
    proto.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "other.model"
    path.write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError):
        pieces.load_model(str(path))


def test_encoder_works_where_the_package_is_not_installed(tmp_path):
    (tmp_path / "sent").write_bytes(cloudpickle.dumps((pieces.Encoder, pieces.load_model())))
    code = "import pickle; kind, model = pickle.load(open('sent', 'rb')); assert kind(model)['\u2581the']; import ledgercheck"
    ran = subprocess.run([sys.executable, "-I", "-c", code], cwd=tmp_path, capture_output=True, text=True, check=False)
    assert ran.stderr.strip().endswith("No module named 'ledgercheck'")
