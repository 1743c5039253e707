"""The manifest against a plain Merkle tree in Python."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adpulse.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, tree string, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(r, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r["doc_id"], r["source"], r["lang"], r["n_chars"], text)))


def plain_tree(leaves):
    """The root, and for each leaf its siblings as (left, right) pairs."""
    nodes, own, steps = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, at in enumerate(own):
            first = at - at % 8
            steps[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
        own = [at // 8 for at in own]
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


def plain(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["lang"]].append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        groups[g].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees[g] = plain_tree([leaf(r, r["text"]) for r in groups[g]])
    root, above = plain_tree([trees[g][0] for g in order])
    for g, top in zip(order, above):
        for r, steps in zip(groups[g], trees[g][1]):
            node = leaf(r, r["text"] and r["text"].lower())
            for left, right in steps + top:
                node = digest(left, node, right)
            yield (r["doc_id"], leaf(r, r["text"]), trees[g][0], root, digest(*(p for s in steps + top for p in s)), node, node == root)


def made_up(spark, sizes):
    """Invented rows: nulls, an empty text, a long one, repeated rows and ids, clashing column names."""
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", None]), lang, rng.choice([3, None]), rng.choice(["", None, "Ab c", "éÉ", "x"]), "p", "t", None)
            for lang, n in sizes.items() for i in rng.sample(range(10 * n), n)]
    rows += [rows[0], (None, "s", None, 1, "T", "", "", ""), (None, "s", None, 2, "T", "", "", ""), (1, "s", "zz", 2, "Long " * 200_000, "", "", "")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(("levels", "sizes"), [(4, {"en": 300, "de": 65}), (1, {"en": 521, "": 8, **{f"l{i}": 1 for i in range(70)}})])
def test_proofs_equal_a_plain_tree(spark, levels, sizes):
    docs = made_up(spark, sizes)
    got = [tuple(r) for r in merkle_manifest.prove_rows(docs, F.lower("text"), levels).collect()]
    assert sorted(got, key=repr) == sorted(plain(docs.collect()), key=repr)
    assert {r[-1] for r in got} == {True, False}


def test_untouched_rows_are_verified(spark):
    rows = merkle_manifest.prove_rows(made_up(spark, {"en": 20})).collect()
    assert len(rows) == 24 and all(r.verified for r in rows)


def test_empty_table(spark):
    assert merkle_manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_is_its_own_root(spark):
    row = merkle_manifest.prove_rows(spark.createDataFrame([(5, "s", "en", 1, "x", "", "", "")], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == digest()
