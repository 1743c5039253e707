"""Byte-pair encoding by a deterministic automaton, and decoding.

The automaton reads tokens. It accepts a sequence exactly if merging the bytes of
the text gives that sequence, so every word has one accepted path. It begins as a
single state that reads every byte. Each merge of ``a`` and ``b``, in order, adds a
gadget: after ``a`` the arc ``b`` goes, and wherever ``a`` can be read the new token
can too, leading to where ``b`` led. Texts are cut into words first; a word takes one
pass, in which the arcs of the table decide which of the tokens that begin at a
position follow the one before. Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.llm.words import slices

#: How the vocabulary's words are cut: contractions, then letters, digits and marks, each with a space in front, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_CHUNKS = 300_000
#: White space by Unicode; the control characters 28 to 31, which Python counts too, are none.
WHITE_SPACE = frozenset(c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f")


@dataclass(frozen=True)
class MergeAutomaton:
    """A token automaton as a table.

    ``open[row[t], s]``, as a bit, says whether state ``s`` has an arc for token ``t``;
    the arc leads to state ``after[t]``. State 0 is the first one. Tokens that are
    interchangeable behind every state share a row.
    """

    open: np.ndarray
    row: np.ndarray
    after: np.ndarray


def compile_merges(n_tokens: int, single: list[int], merges: list[tuple[int, int, int]]) -> MergeAutomaton:
    """The automaton of ``merges``, each (left, right, merged), over tokens that begin as ``single`` ones.

    A state or a row is copied only when a merge first tells it from the others that share it.
    """
    row, after = np.zeros(n_tokens, np.int32), np.zeros(n_tokens, np.int32)
    row[:] = 1  # of tokens that no merge makes: never open
    row[single] = 0
    arcs = np.zeros((1024, 128), np.uint8)
    arcs[0, 0] = 1
    rows, states = 2, 1
    sharing_row, sharing_state = {0: len(single)}, {0: len(single) + 1}  # every word begins at state 0

    def is_open(t: int, s: int) -> bool:
        return bool(arcs[row[t], s >> 3] >> (s & 7) & 1)

    for left, right, merged in merges:
        state, end = int(after[left]), int(after[right])
        if row[left] == 1 or not is_open(right, state):
            continue  # the two never meet: earlier merges always take one of them
        if sharing_state[state] > 1 or left == right:
            if states == 8 * arcs.shape[1]:
                arcs = np.concatenate([arcs, np.zeros_like(arcs)], 1)
            same = arcs[:rows, state >> 3] >> np.uint8(state & 7) & np.uint8(1)
            arcs[:rows, states >> 3] |= same << np.uint8(states & 7)
            sharing_state[state] -= 1
            state, sharing_state[states] = states, 1
            after[left], states = state, states + 1
        if sharing_row[int(row[right])] > 1:
            if rows == len(arcs):
                arcs = np.concatenate([arcs, np.zeros_like(arcs)])
            arcs[rows] = arcs[row[right]]
            sharing_row[int(row[right])] -= 1
            row[right], sharing_row[rows], rows = rows, 1, rows + 1
        arcs[row[right], state >> 3] &= ~np.uint8(1 << (state & 7))
        row[merged], after[merged] = row[left], end
        sharing_row[int(row[left])] += 1
        sharing_state[end] += 1
    return MergeAutomaton(np.ascontiguousarray(arcs[:rows, : (states + 7) // 8]), row, after)


@dataclass(frozen=True)
class PairVocabulary:
    """Tokens by id as bytes, their automaton, and texts that stand for a token of their own wherever they occur."""

    digest: str
    labels: tuple[bytes, ...]
    automaton: MergeAutomaton
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """How vocabulary files write bytes: printable ones as themselves, the rest as letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(tokenizer_file: str) -> PairVocabulary:
    """The vocabulary of a byte-level BPE definition in JSON, compiled. Truncation and padding are ignored."""
    with open(tokenizer_file, "rb") as f:
        content = f.read()
    definition = json.loads(content)
    model, cut = definition["model"], definition["pre_tokenizer"] or {}
    if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or definition["normalizer"]:
        raise ValueError("the definition is not one of plain byte-level BPE")
    letters, ids = _byte_letters(), model["vocab"]
    added = {t["content"]: t["id"] for t in definition["added_tokens"]}
    labels = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for text, i in ids.items():
        labels[i] = bytes(map(letters.__getitem__, text)) if text not in added else text.encode()
    for text, i in added.items():
        labels[i] = text.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    single = [ids[c] for c in letters if c in ids]
    if len(single) < 256 or len({m for _, _, m in merges}) < len(merges):
        raise ValueError("the vocabulary lacks bytes, or merges make a token twice")
    return PairVocabulary(hashlib.sha256(content).hexdigest(), tuple(labels), compile_merges(len(labels), single, merges), added)


class PairCoder:
    """Encodes texts, remembering the ids of what stands between single spaces."""

    def __init__(self, vocabulary: PairVocabulary):
        import regex

        self.vocabulary, self.labels = vocabulary, vocabulary.labels
        self.words = regex.compile(WORD_PATTERN).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self.single_space = regex.compile(r"(?<=\S) (?=\S)").split
        self._index_labels()
        self.known: dict[str, bytes] = {}

    def _index_labels(self) -> None:
        """A trie of the labels; ``child[node, byte]`` is 0 where it ends, and inner nodes come first."""
        special = set(self.vocabulary.special.values())
        tokens = {label: i for i, label in enumerate(self.labels) if label and i not in special}
        prefixes = {label[:n] for label in tokens for n in range(1, len(label))}
        nodes = {label: i for i, label in enumerate([b"", *sorted(prefixes), *sorted(tokens.keys() - prefixes)])}
        self.inner = len(prefixes) + 1
        self.child = np.zeros((self.inner, 256), np.int32)
        self.token = np.full(len(nodes), -1, np.int32)
        for label, node in nodes.items():
            if label:
                self.child[nodes[label[:-1]], label[-1]] = node
                self.token[node] = tokens.get(label, -1)

    def split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after the other, and where each word's end. The words are read side by side."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        begins = ends - np.fromiter(map(len, words), np.int64, len(words))
        left = np.repeat(ends, ends - begins) - np.arange(len(data))  # bytes from here to the end of the word
        at, node, found = np.arange(len(data)), np.zeros(len(data), np.int32), []
        length = 0
        while len(at):  # every token that begins anywhere
            node = self.child[node, data[at + length]]
            length += 1
            token = self.token[node]
            hit = token >= 0
            found.append((at[hit].astype(np.int32), token[hit], np.full(int(hit.sum()), length, np.int32)))
            more = (node > 0) & (node < self.inner) & (left[at] > length)
            at, node = at[more], node[more]
        at, token, size = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        place = at - np.repeat(begins, ends - begins)[at] if len(at) else at
        order = np.argsort(place.astype(np.uint16) if len(place) and place.max() < 1 << 16 else place, kind="stable")
        at, token, size = at[order], token[order], size[order]
        table = self.vocabulary.automaton
        # One place more than bytes a word, for the state behind its last token.
        shift = np.repeat(np.arange(len(words)), ends - begins)
        start = at + shift[at] if len(at) else at
        state, last = np.zeros(len(data) + len(words), np.int32), np.full(len(data) + len(words), -1, np.int32)
        for a, b in _runs(place[order]):
            before = state[start[a:b]]
            ok = table.open[table.row[token[a:b]], before >> 3] >> (before & 7).astype(np.uint8) & 1 == 1
            end = start[a:b][ok] + size[a:b][ok]
            last[end] = token[a:b][ok]
            state[end] = table.after[last[end]]
        lengths = np.fromiter(map(len, self.labels), np.int64, len(self.labels))
        back, floor = ends + np.arange(len(words)), begins + np.arange(len(words))
        chosen = np.zeros(len(last), bool)
        while len(back):  # from the end of each word, one token at a time
            going = back > floor
            back, floor = back[going], floor[going]
            chosen[back] = True
            back = back - lengths[last[back]]
        return last[chosen], np.cumsum(chosen)[ends + np.arange(len(words))]

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, cut into words."""
        cut = [[c] if c[1:].isalpha() and c.isascii() and c[0] != "'" else self.words(c) for c in chunks]
        ids, ends = self.split([w.encode() for some in cut for w in some])
        data, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
        stops = [ends[n] for n in accumulate(map(len, cut), initial=0)]
        return [data[a:b] for a, b in zip(stops, stops[1:])]

    def _plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens.

        A text is cut before its single spaces, over which no word reaches, and the ids of
        what follows a space are remembered. A space beside other white space is no such
        cut; those show at the edges of the chunks.
        """
        cut = [t.split(" ") for t in texts]
        inner = [c[1:-1] for c in cut]
        ragged = {c for c in set().union(*inner).difference(self.known) if not c or c[0] in WHITE_SPACE or c[-1] in WHITE_SPACE}
        for i, c in enumerate(cut):
            if c[0][-1:] in WHITE_SPACE or c[-1][:1] in WHITE_SPACE or not ragged.isdisjoint(inner[i]):
                cut[i] = self.single_space(texts[i])
                inner[i] = cut[i][1:-1]
        new = list(set().union(*inner).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_CHUNKS:
            self.known.clear()
            new = list(set().union(*inner))
        ids = self._learn([*(c[0] for c in cut), *(" " + c[-1] if len(c) > 1 else "" for c in cut), *(" " + c for c in new)])
        self.known.update(zip(new, ids[2 * len(cut) :]))
        find = self.known.__getitem__
        return [first + b"".join(map(find, some)) + last for first, some, last in zip(ids, inner, ids[len(cut) :])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if not self.special:
            return self._plain(texts)
        parts = [self.special.split(t) for t in texts]  # special tokens stand at the odd places
        plain = iter(self._plain([p for some in parts for p in some[::2]]))
        special = {t: np.int32(i).tobytes() for t, i in self.vocabulary.special.items()}
        return [b"".join(special[p] if i % 2 else next(plain) for i, p in enumerate(some)) for some in parts]


def join_labels(labels: tuple[bytes, ...], ids: list[int]) -> str:
    """The text of token ids."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


def _runs(sorted_values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last index of each run of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(sorted_values)) + 1).tolist(), len(sorted_values)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


_coders: dict[str, PairCoder] = {}


def _coder(digest: str, shared: Broadcast) -> PairCoder:
    """One coder per process, so that tasks build on the words of those before them."""
    if digest not in _coders:
        _coders.clear()
        _coders[digest] = PairCoder(shared.value)
    return _coders[digest]


def encode_texts(docs: DataFrame, vocabulary: PairVocabulary) -> DataFrame:
    """The token ids of every text: ``doc_id, ids, n_tokens`` per row of ``docs`` (``doc_id, text``; other columns are ignored).

    Null and empty texts have no ids.
    """
    shared, digest = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.digest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(digest, shared)
        for batch in batches:
            for first, last in slices(batch.column(1)):
                ids = coder.encode([t or "" for t in batch.column(1).slice(first, last - first).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                    pa.array(np.diff(ends), pa.int64())], ["doc_id", "ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, n_tokens long")


def decode_ids(encoded: DataFrame, vocabulary: PairVocabulary) -> DataFrame:
    """``encoded`` with the text of its ``ids`` as ``text``; bytes that are no UTF-8 become U+FFFD, and null ids the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.labels)
    columns = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = shared.value
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                lists = some.column("ids")
                ids, ends = lists.flatten().to_numpy().tolist(), np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_pylist()]).tolist()
                texts = [join_labels(labels, ids[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [*columns, "text"])

    rows = encoded.select(*columns)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("text", StringType())]))
