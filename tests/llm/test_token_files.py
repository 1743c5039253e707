"""Token files: exact round trips, and ids equal to those of the tokenizer library on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm import id_coder, token_files

SCHEMA = "doc_id long, text string, ids string"


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 129, 5000, 200_001])
def test_block_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 300, n), np.zeros(n, int), rng.zipf(1.2, n) % 49_408, np.tile(rng.integers(0, 49_408, 97), n // 97 + 1)[:n]):
        assert np.array_equal(id_coder.decode(id_coder.encode(ids, 49_408)), ids)


def test_repeated_ids_cost_little():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_408, 1000), 200)
    assert len(id_coder.encode(ids, 49_408)) < 0.25 * len(ids)  # half of it are the ends of the lanes


def test_damage_is_noticed():
    block = bytearray(id_coder.encode(np.arange(1000), 1000))
    block[700] ^= 4
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode(bytes(block))


def test_files_hold_the_ids_of_the_library(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 2000)
    rng = random.Random(1)
    words = ["Straße", "don't", "x y", "́a", "<|endoftext|>", "\x01", "a\x01b", "😀", "ΣΑΣ", "1234", "%$#", " ", *[f"word{i}ing" for i in range(300)]]
    texts = [None, "", " \n", "long " * 20_000] + [rng.choice([" ", "\n", "\x0b"]).join(rng.choices(words, k=rng.randrange(80))) for _ in range(200)]
    rows = [(rng.randrange(10**6), t, "x") for t in texts]
    rows += [rows[7], (None, "no id", "x")]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), file, str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    library = Tokenizer.from_file(file)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    want = sorted((str(d), [*library.encode(t or "", add_special_tokens=False).ids, 1]) for d, t, _ in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    start = 0
    for r in got:
        assert (r.start, 4 * r.n_tokens) == (start, len(r.ids)) and zlib.crc32(r.ids)
        start += r.n_tokens


def test_empty_table(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), file, str(tmp_path / "ids"))
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
