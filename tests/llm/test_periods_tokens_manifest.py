"""Periodic runs, byte-pair encoding and hash trees on small rows made up for the tests,
against brute force, the tokenizers library and trees built by hand."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest, runs, tokens

SCHEMA = "doc_id long, text string, runs string, ids string, tree string, at int"


def _table(spark, texts):
    return spark.createDataFrame([(k // 2, t, "r", "i", "t", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def _runs(words, shortest):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start:start + length]
            if end > start and length >= max(shortest, 2 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.add((start, length, period))
            start = end + 1 if end == start else end
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    chance = random.Random(3)
    for _ in range(500):
        period = chance.randint(1, 9)
        words = [chance.randrange(3) for _ in range(chance.randint(1, 40))]
        if chance.random() < 0.5:
            words = (words[:period] * 40)[:len(words)] + words[:3]
        for shortest in (2, 12):
            assert runs.find_runs(np.array(words), shortest) == _runs(words, shortest)


def test_run_detection_takes_linear_steps_on_one_repeated_word():
    assert runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_periodic_texts_are_collapsed(spark):
    chance = random.Random(4)
    text = lambda n: " ".join(f"w{chance.randrange(40)}" for _ in range(n))
    texts = [f"{text(9)}\n{(text(7) + ' ') * 5}{text(4)}", " ".join(["é"] * 12), " ".join(["é"] * 11), None, "", " \t\n",
             *[f"{(text(3) + '  ') * 6}and {(text(2) + ' ') * 9}"] * 2, text(50), (text(400) + "\r\n") * 60]
    got = runs.periodic_runs(_table(spark, texts))
    assert got.columns == ["doc_id", "n_words", "runs", "text"]
    want = []
    for k, t in enumerate(texts):
        words = (t or "").split()
        found = _runs(words, 12) if len(words) < 1000 else [(0, 24_000, 400)]
        gone = {at for start, length, period in found for at in range(start + period, start + length)}
        want.append((k // 2, len(words), found, " ".join(w for at, w in enumerate(words) if at not in gone)))
    assert sorted((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.text) for r in got.collect()) == sorted(want)
    assert runs.periodic_runs(_table(spark, texts).limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_tokens_equal_those_of_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    chance = random.Random(5)
    # Deliberately odd characters: controls, blanks of many scripts, letters that fold or split.
    letters = [chr(c) for c in (*range(0x20, 0x250), 0, 0x1C, 0x130, 0x301, 0x3A3, 0x85, 0xA0, 0x2028, 0x958, 0x4E00, 0x1F600)]
    letters += ["'s", "'LL", "aaaa", " ", "\n", "<|endoftext|>", "<|ENDOFTEXT|>"] * 30
    texts = ["".join(chance.choice(letters) for _ in range(chance.randint(0, 80))) for _ in range(400)]
    texts += [None, "", "  ", "Same words here.", "Same words here.", "ab" * 50_000, "x<|startoftext|>y " * 3]
    table = _table(spark, texts)
    got = tokens.decoded(tokens.encoded(table, vocabulary), vocabulary)
    assert got.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    want = []
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((k // 2, len(ids), ids, library.decode(ids, skip_special_tokens=False)))
    found = [(r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got.collect()]
    assert sorted(found) == sorted(want)
    assert tokens.decoded(tokens.encoded(table.limit(0), vocabulary), vocabulary).count() == 0


def _tree(digests, arity):
    """Root of the digests and the siblings before and after each one, level by level."""
    nodes = [(digest, [k]) for k, digest in enumerate(digests)]
    steps = [[] for _ in digests]
    while len(nodes) > 1:
        cut = [nodes[k:k + arity] for k in range(0, len(nodes), arity)]
        nodes = []
        for run in cut:
            own = [digest for digest, _ in run]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    steps[leaf].append(("".join(own[:k]), "".join(own[k + 1:])))
            nodes.append((sha256("".join(own).encode()).hexdigest(), [x for _, leaves in run for x in leaves]))
    return nodes[0][0], steps


@pytest.mark.parametrize("arity", [2, 16])
def test_manifest_equals_a_tree_built_by_hand(spark, arity):
    # With two children a node, blocks hold eight leaves, so the larger trees span several levels of blocks.
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "é": 17, "z": 70}
    rows = [(k, f"text {k}", "r", "i", tree, 5) for tree, size in sizes.items() for k in range(size)]
    rows += [(4, "text 4", "r", "i", "z", 5)] * 2 + [(None, None, "r", "i", "z", 5)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn(
        "digest", manifest.row_digest(F.col("doc_id"), F.col("text"))).repartition(4)
    got = manifest.manifest(table, "tree", ["doc_id"], "digest", arity)
    assert got.columns == [*table.columns, "subroot", "root", "witness"]
    found = got.withColumn("again", manifest.folded(F.col("digest"), F.col("witness"))).withColumn(
        "other", manifest.folded(F.sha2(F.lit("x"), 256), F.col("witness"))).collect()
    leaf = lambda *values: sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()
    order = sorted(sizes, key=lambda tree: (tree is not None, (tree or "").encode()))
    trees = {}
    for tree in order:
        own = sorted((r for r in rows if r[4] == tree), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[tree] = [leaf(r[0], r[1]) for r in own], *_tree([leaf(r[0], r[1]) for r in own], arity)
    root, upper = _tree([trees[tree][1] for tree in order], arity)
    want = [(tree, digest, trees[tree][1], root, own + further)
            for tree, further in zip(order, upper) for digest, own in zip(trees[tree][0], trees[tree][2])]
    key = lambda row: (row[0] or "\0", row[1:])
    assert sorted(((r.tree, r.digest, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in found), key=key) == sorted(want, key=key)
    assert all(r.again == r.root != r.other for r in found)
    assert manifest.manifest(table.limit(0), "tree", ["doc_id"], "digest").count() == 0
