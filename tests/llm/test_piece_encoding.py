"""Piece encoding against the library's own search for the best split, a plain search, and exact round trips."""

import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from adpulse.llm.piece_encoding import SPACE, PieceCoder, decode_ids, encode_texts, read_pieces

TEXTS = [None, "", " ", "\n", "Hello world", "a  b\n c\t", " x", "ﬁ é é 日本 😀", "ab\xa0c\r\nd", "x\0y", "z" * 3000, "\n\n a \n", "▁".replace("▁", " ▲ "), "The quick brown fox, 1234!"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_best_splits_equal_the_library(model_file):
    with open(model_file, "rb") as f:
        # Field 3 of the training settings (field 2 of the model) is the model's kind; 1 splits by best sum of scores.
        library = SentencePieceProcessor(model_proto=f.read() + b"\x12\x02\x18\x01")
    coder, rng = PieceCoder(read_pieces(model_file)), random.Random(1)
    for _ in range(500):
        text = " ".join("".join(rng.choices("abcdeinorst.éñüß", k=rng.randrange(1, 15))) for _ in range(20))
        assert np.frombuffer(coder.encode(text), "i4").tolist() == library.encode(text)


def test_best_split_of_any_pieces():
    rng = random.Random(2)
    pieces = [(f"<0x{i:02X}>", 0.0, "byte") for i in range(256)]
    pieces += [(p, -rng.random() * 9, "") for p in sorted({rng.choice([SPACE, ""]) + "".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(40)} - {""})]
    coder = PieceCoder(pieces)
    score = {p: s for p, s, k in pieces if not k}
    for _ in range(300):
        word = SPACE + "".join(rng.choices("abcd", k=9))
        best = [0.0]
        for end in range(1, len(word) + 1):
            ways = [best[s] + score[word[s:end]] for s in range(end) if word[s:end] in score]
            best.append(max(ways + [best[-1] + coder.unknown] * (word[end - 1] not in score)))
        unknown = sum(i < 256 for i in coder.split(word)) - 2 * (0xE2 in [i for i in coder.split(word) if i < 256])
        got = sum(pieces[i][1] for i in coder.split(word)) + coder.unknown * unknown
        assert got == pytest.approx(best[-1])


def test_round_trip(spark, model_file):
    docs = spark.createDataFrame([*((i, t, "x") for i, t in enumerate(TEXTS)), (3, "\n", "x")], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, model_file)
    decoded = decode_ids(encoded, model_file).collect()
    assert len(decoded) == len(TEXTS) + 1
    assert all(r.text == (TEXTS[r.doc_id] or "") and r.n_tokens == len(r.ids) for r in decoded)
    empty = spark.createDataFrame([], docs.schema)
    assert decode_ids(encode_texts(empty, model_file), model_file).count() == 0


def test_long_runs_of_unknown_characters_take_time_in_proportion(model_file):
    coder, text = PieceCoder(read_pieces(model_file)), "\U000130B8" * 400_000
    start = time.perf_counter()
    assert len(coder.encode(text)) == 4 * (4 * len(text) + 1)
    assert time.perf_counter() - start < 10
