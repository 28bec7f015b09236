import os
import time

import numpy as np
from sentencepiece import SentencePieceProcessor

from paddock.llm import pieces
from paddock.llm.pieces import Encoder, decode, encode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "Plain words, and numbers 12345.", "     five spaces", "tab\tand\nline  end ", "ééé 漢字 \U0001F600 ÿ",
         "aaaaaaaaaaaa bananana", "x" * 300 + " ====== ......", "def f(x):\n        return x", "\x00\x01"]


def test_ids_equal_byte_pair_merging_of_the_library(prose):
    texts = TEXTS + [prose(i, 60) for i in range(20)]
    library = SentencePieceProcessor(model_file=MODEL)
    assert [i.tolist() for i in Encoder(MODEL).encode([t.encode() for t in texts])] == library.encode(texts)


def test_round_trip_with_null_and_repeated_rows(spark):
    rows = [*enumerate(TEXTS), (99, None), (0, TEXTS[0])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, ids int")
    back = decode(encode(docs), model=MODEL).collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((i, t or "") for i, t in rows)
    assert all(np.frombuffer(r.ids, "<u4").size == 0 for r in back if r.doc_id == 99)


def test_empty_table(spark):
    assert encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_runs_of_spaces_take_no_quadratic_time():
    text, encoder = " " * 20_000 + "x", Encoder(MODEL)
    begun = time.process_time()
    ids = encoder.encode([text.encode()])[0].tolist()
    assert time.process_time() - begun < 5
    assert ids == SentencePieceProcessor(model_file=MODEL).encode(text)


def test_frequent_words_stay_when_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 20)
    encoder, library = Encoder(MODEL), SentencePieceProcessor(model_file=MODEL)
    for i in range(5):
        text = "often often again again " + " ".join(f"rare{i}x{j}" for j in range(30))
        assert encoder.encode([text.encode()])[0].tolist() == library.encode(text)
    encoder.encode([b"often again"])
    assert {"\u2581often", "\u2581again"} <= encoder.code.keys() and len(encoder.code) <= 20
