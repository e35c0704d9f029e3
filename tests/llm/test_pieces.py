"""Merge-type encoding and decoding against the SentencePiece library."""
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pitlake.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: control strings as plain text, long runs of blanks, marks beyond the vocabulary, one very long word.
ODD = [None, "", " ", "  ", "a", " a  b ", "\n\t\r\n", "▁a▁▁", "<s>x</s><unk><0x41>", "\x00", "🏳️‍🌈 é ｱ 取据数获", " " * 999 + "x",
       "ab" * 5000, "weil der\nÄhm", "ᚠᛇᚻ" * 30, "1234567890.,;" * 50]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


@pytest.fixture(scope="module")
def model():
    with open(FILE, "rb") as f:
        return pieces.PieceModel(f.read())


def ids_of(model, text):
    return np.frombuffer(b"".join(model.encode(text)), "<u4")


def test_random_texts_equal_the_library(library, model):
    rnd, names = random.Random(5), [*model.ids]
    for _ in range(4000):
        if rnd.random() < 0.5:
            text = "".join(rnd.choice(names) for _ in range(rnd.randint(0, 7))).replace("▁", " ")
        else:
            letters = rnd.choice(["ab ", "etaoin shrdlu", " \n\t", "0123 .,()", "éèñß a", "取据数 獲", "    x"])
            text = "".join(rnd.choice(letters) for _ in range(rnd.randint(0, 60)))
        assert ids_of(model, text).tolist() == library.encode(text), text


def test_any_ids_decode_like_the_library(library, model):
    rnd = random.Random(6)
    for _ in range(4000):
        ids = [rnd.choice([0, 1, 2, rnd.randint(3, 258), rnd.randint(3, 258), rnd.randrange(len(library))]) for _ in range(rnd.randint(0, 8))]
        assert model.decode(np.array(ids, np.uint32)) == library.decode(ids), ids


def test_long_texts_go_in_slices(library, model, monkeypatch):
    text = " ".join(["weather", "  Straße", "\n\nOctober"] * 400)
    monkeypatch.setattr(pieces, "SLICE", 50)
    monkeypatch.setattr(pieces, "REMEMBERED", 2)
    assert len(list(model.encode(text))) > 50
    ids = ids_of(model, text)
    assert ids.tolist() == library.encode(text) and model.decode(ids) == text


def test_tables(spark, library):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(ODD + ODD[:3])], "doc_id long, text string, token_ids int")
    coded = pieces.encode_texts(spark, docs, FILE)
    rows = pieces.decode_texts(spark, coded, FILE).collect()
    assert len(rows) == len(ODD) + 3 and set(rows[0].asDict()) == {"doc_id", "text", "token_ids", "decoded"}
    for row in rows:
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want)
    assert pieces.encode_texts(spark, docs.limit(0), FILE).count() == 0
