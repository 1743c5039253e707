"""Byte-pair encoding against plain merging, and against the tokenizer library."""

import os
import random

import numpy as np
import pytest

from adpulse.llm import pair_encoding as pe

SCHEMA = "doc_id long, text string, ids string, n_tokens string"


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    return pe.read_vocabulary(vocabulary_file)


@pytest.fixture(scope="module")
def library(vocabulary_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_file)


#: Texts made up for their white space, repeated letters, marks, scripts and special tokens.
TEXTS = [
    "", None, " ", "\n", "  a  b ", "hello  world\n\n foo \n bar", "a\n b", "I'll don't 'S's", "a" * 5000, "日本語 テスト 🙂🙂", "<|endoftext|> a<|endoftext|><|endoftext|>",
    "\x1c a", "a\x1c b\x85c \u3000x", "٣٤ ²½ x", "e\u0301 " * 40, "one two one", "one two one", "x" + " word" * 60_000, "\t\ttab 'quote",
]


def plain_merge(word, merges):
    """Join the neighbours whose merge comes first, everywhere from the left, until none is left."""
    word = list(word)
    while pairs := [merges[p] for p in zip(word, word[1:]) if p in merges]:
        first, joined = min(pairs), []
        for t in word:
            if joined and merges.get((joined[-1], t)) == first:
                joined[-1] = first[1]
            else:
                joined.append(t)
        word = joined
    return word


def test_automaton_accepts_exactly_the_merged_sequences():
    """Random merges over three letters, tried on every short word."""
    for seed in range(40):
        rng = random.Random(seed)
        texts, merges = {0: "a", 1: "b", 2: "c"}, []
        while len(merges) < 12:
            left, right = rng.choice(list(texts)), rng.choice(list(texts))
            if texts[left] + texts[right] not in texts.values():
                merges.append((left, right, len(texts)))
                texts[len(texts)] = texts[left] + texts[right]
        table = pe.compile_merges(len(texts), [0, 1, 2], merges)
        order = {(a, b): (rank, m) for rank, (a, b, m) in enumerate(merges)}
        for _ in range(200):
            word = [rng.randrange(3) for _ in range(rng.randrange(1, 10))]
            text, paths = "".join(texts[t] for t in word), [([], 0, 0)]
            accepted = []
            while paths:
                tokens, at, state = paths.pop()
                if at == len(text):
                    accepted.append(tokens)
                for t, label in texts.items():
                    if text.startswith(label, at) and table.open[table.row[t], state >> 3] >> (state & 7) & 1:
                        paths.append(([*tokens, t], at + len(label), int(table.after[t])))
            assert accepted == [plain_merge(word, order)]


def test_equals_the_library(spark, vocabulary, library):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], SCHEMA)
    encoded = pe.encode_texts(docs, vocabulary)
    for r in pe.decode_ids(encoded, vocabulary).collect():
        want = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.n_tokens) == (want, len(want)), TEXTS[r.doc_id]
        assert r.text == library.decode(want, skip_special_tokens=False) == (TEXTS[r.doc_id] or "")


def test_every_character_beside_spaces(vocabulary, library):
    texts = [t for i in range(1, 0x3100) for t in (f"a{chr(i)} {chr(i)}b", f"q {chr(i)}{chr(i)} 1")]
    coder = pe.PairCoder(vocabulary)
    got = [np.frombuffer(ids, np.int32).tolist() for ids in coder.encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_forgetting_words_changes_nothing(vocabulary, monkeypatch):
    coder, texts = pe.PairCoder(vocabulary), [f"some words {i} {i % 7} here" for i in range(50)]
    want = coder.encode(texts)
    monkeypatch.setattr(pe, "REMEMBERED_CHUNKS", 10)
    assert [coder.encode([t])[0] for t in texts] == want


def test_ids_that_break_characters(vocabulary, library):
    ids = library.encode("🙂é").ids
    for part in (ids[:1], ids[1:], ids[::-1]):
        assert pe.join_labels(vocabulary.labels, part) == library.decode(part, skip_special_tokens=False)


def test_empty_table(spark, vocabulary):
    assert pe.decode_ids(pe.encode_texts(spark.createDataFrame([], SCHEMA), vocabulary), vocabulary).count() == 0
