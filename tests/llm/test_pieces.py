import random

import numpy as np
import pytest
import sentencepiece

from lendwatch.llm.pieces import PieceCodec, default_model, encode_pieces

ODD = ["", " ", "  two  spaces ", "a\tb\nc\r\n", "\0x", "</s> <0x41> <unk> <s>", "日本語の文\U0001f600", "▁a▁▁b", "é ﬁ １", "  x", "1234 0x1F", " " * 500, "ab" * 4000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_ids_and_texts_equal_those_of_the_library(library):
    with open(default_model(), "rb") as f:
        ours = PieceCodec(f.read())
    draw = random.Random(3)
    letters = "aaabcdehilnorstu   ▁\n.,'ABT09éßñж中́\U0001f600"
    texts = [*ODD, *("".join(draw.choices(letters, k=draw.randint(1, 120))) for _ in range(2000))]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text)
        assert ours.decode(ids) == library.decode(ids.tolist())


def test_ids_that_no_text_gives_decode_as_in_the_library(library):
    with open(default_model(), "rb") as f:
        ours = PieceCodec(f.read())
    draw = random.Random(4)
    for _ in range(2000):
        ids = [draw.choice([draw.randint(3, 258), draw.randint(0, 31_999)]) for _ in range(draw.randint(0, 12))]
        assert ours.decode(np.array(ids, dtype=np.int32)) == library.decode(ids)


def test_tables(odd_docs, no_docs, library):
    encoded, name = encode_pieces(odd_docs, default_model())
    rows = encoded.collect()
    assert len(rows) == odd_docs.count() and encode_pieces(no_docs, default_model())[0].count() == 0
    for row in rows:
        theirs = library.encode(row["text"] or "")
        assert row[name]["ids"] == theirs and row[name]["decoded"] == library.decode(theirs) and row[name]["checked"]
