import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from campuspulse.llm import pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


def texts():
    rng = random.Random(6)
    made = ["".join(rng.choice("aabeinost  \n\té▁𓀀.1ñ") for _ in range(rng.randrange(60))) for _ in range(3000)]
    return ["", " ", "  two  spaces ", "def f(x):\n        return x", "unbelievable internationalization", "\x00", "a" * 5000, *made]


def test_ids_are_those_of_the_vocabularys_own_library():
    library, encoder = SentencePieceProcessor(model_file=pieces.model_path()), pieces.PieceEncoder(pieces.model_path())
    plain = [t for t in texts() if pieces.SPACE not in t]
    assert [x.tolist() for x in encoder.encode(plain)] == library.encode(plain)


def test_decoding_gives_every_text_back(spark):
    rows = [(i, t) for i, t in enumerate([None, *texts()])]
    docs = spark.createDataFrame(rows, "pieces_id long, text string")
    got = {r.pieces_id: r.pieces for r in pieces.encode_and_decode(docs).collect()}
    assert all(got[i].decoded == (t or "") for i, t in rows) and got[0].ids == []
    assert pieces.encode_and_decode(docs.limit(0)).count() == 0


def test_memory_bounds_do_not_change_results(monkeypatch):
    encoder = pieces.PieceEncoder(pieces.model_path())
    whole = [x.tolist() for x in encoder.encode(texts())]
    monkeypatch.setattr(pieces, "WORDS_KNOWN", 5)
    assert [x.tolist() for t in texts() for x in encoder.encode([t])] == whole
