"""Byte-pair encoding of whole texts, and back.

Each task keeps an index of its words: for every pair of neighbouring symbols that the
vocabulary can merge, the positions where it stands.  The merges are then applied in the
vocabulary's order, each to all of its positions at once, and only the lists of the pairs
around them change.  A word that a task has met before is not encoded again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.sources.tables import load

_CACHED = 1 << 17
_SLICE_BYTES = 2 << 20
# Vocabularies write bytes as characters below this one; added tokens follow as one symbol each.
_FIRST_ADDED = 0x200


def _gather(pool: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``which`` of a pool cut at ``bounds``, one after the other, and their bounds."""
    size = np.diff(bounds)[which]
    ends = np.concatenate([[0], np.cumsum(size)])
    return pool[np.repeat(bounds[which] - ends[:-1], size) + np.arange(ends[-1])], ends


class PairIndex:
    """The merges of a vocabulary and, while words are encoded, where each can be applied."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        merged = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        made = np.full(max(ids.values()) + 1, -1)
        made[merged[:, 2]] = np.arange(len(merged))
        if (made >= 0).sum() < len(merged) or (made[merged[:, :2]] >= np.arange(len(merged))[:, None]).any():
            raise ValueError("merges must be listed in the order in which their tokens arise")
        self.merges = merged.tolist()
        pairs = merged[:, 0] << 32 | merged[:, 1]
        self.rank = np.argsort(pairs)
        self.pairs = np.append(pairs[self.rank], -1)

    def encode(self, token: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words, which begin and end at ``bounds``, into tokens."""
        size = len(token)
        # Position ``size`` stands for the outside of a word and holds no symbol.
        before, after = np.arange(-1, size), np.arange(1, size + 2)
        before[bounds] = after[bounds[1:] - 1] = after[size] = size
        token = np.append(token, -1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(at: np.ndarray) -> None:
            pairs = token[at] << 32 | token[after[at]]
            found = np.searchsorted(self.pairs[:-1], pairs)
            known = self.pairs[found] == pairs
            at, found = at[known & (pairs >= 0)], self.rank[found[known & (pairs >= 0)]]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    rank = int(found[start])
                    if rank not in places:
                        places[rank] = []
                        heappush(active, rank)
                    places[rank].append(at[start:end])

        note(np.arange(size))
        while active:
            rank = heappop(active)
            first, second, merged = self.merges[rank]
            at = places.pop(rank)
            at = at[0] if len(at) == 1 else np.unique(np.concatenate(at))
            # An earlier merge may have taken either symbol since the place was noted.
            at = at[(token[at] == first) & (token[after[at]] == second)]
            if first == second and len(at) > 1:
                # Of places that overlap, every other one counts, from the left.
                new = np.append(True, after[at[:-1]] != at[1:])
                nth = np.arange(len(at))
                at = at[(nth - np.maximum.accumulate(np.where(new, nth, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = merged, -1
            after[at] = after[gone]
            before[after[at]] = at
            note(np.concatenate([at, before[at]]))
        kept = token[:-1] >= 0
        return token[:-1][kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


class Vocabulary:
    """A byte-pair vocabulary file of the tokenizers library that marks word ends.

    The file's own rules fold and split the text; the merging is done here.  Its splitting
    must not join what blanks part."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        alphabet = [t for t in model["vocab"] if len(t) == 1]
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or stored["decoder"] is not None
                or ord(max(alphabet)) >= _FIRST_ADDED):
            raise ValueError("only byte-level BPE vocabularies that mark word ends and have no decoder can be read")
        self.tokenizer = Tokenizer.from_file(path)
        rules = stored["pre_tokenizer"]["pretokenizers"]
        ascii_text = "".join(map(chr, range(33, 127)))
        if ([r["type"] for r in rules] != ["Split", "ByteLevel"]
                or self.tokenizer.normalizer.normalize_str(ascii_text) != ascii_text.lower()):
            raise ValueError("only vocabularies that fold case and split by a pattern can be read")
        self.pattern = regex.compile(rules[0]["pattern"]["Regex"] + "| ")
        self.ids = self.tokenizer.get_vocab()
        self.index = PairIndex(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        added = sorted((t["content"] for t in stored["added_tokens"]), key=len, reverse=True)
        self.added = {text: chr(_FIRST_ADDED + k) for k, text in enumerate(added)}
        self.find_added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.find_other = re.compile("|".join([r"\s", *map(re.escape, added)]))
        self.inside = np.full(_FIRST_ADDED + len(added), -1)
        self.last = self.inside.copy()
        for c in alphabet:
            self.inside[ord(c)], self.last[ord(c)] = self.ids[c], self.ids[c + model["end_of_word_suffix"]]
        self.last[_FIRST_ADDED:] = [self.ids[text] for text in added]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _split(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of pieces of text that hold no ASCII blank, and the piece of each."""
        normalize = self.tokenizer.normalizer.normalize_str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # Where no piece holds a blank of any script, blanks part the pieces, so that one call
        # can split many.  In printable ASCII text the split pattern alone does.
        plain = [k for k, p in enumerate(pieces) if p and not self.find_other.search(p)]
        ascii_only = [k for k in plain if pieces[k].isascii() and pieces[k].isprintable()]
        plain = sorted(set(plain).difference(ascii_only))
        words = self.pattern.findall(" ".join([pieces[k] for k in ascii_only]).lower())
        blank = np.fromiter((word == " " for word in words), bool, len(words))
        owner = np.array(ascii_only, np.int64)[np.cumsum(blank)[~blank]].tolist()
        words = [word for word in words if word != " "]
        if plain:
            text = normalize(" ".join([pieces[k] for k in plain]))
            found = split(text)
            blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
            if len(blanks) != len(plain) - 1:
                raise ValueError("the vocabulary's rules add or remove blanks")
            words += [word for word, _ in found]
            owner += np.array(plain)[np.searchsorted(blanks, [at for _, (at, _) in found])].tolist()
        for k in sorted(set(range(len(pieces))).difference(ascii_only, plain)):
            start = 0
            for added in [*self.find_added.finditer(pieces[k]), None]:
                text = pieces[k][start:added.start() if added else None]
                own = [word for word, _ in split(normalize(text))] if text else []
                if added:
                    own.append(self.added[added.group()])
                    start = added.end()
                words += own
                owner += [k] * len(own)
        return words, np.array(owner, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        words, owner = self._split(pieces)
        order = np.argsort(owner, kind="stable")
        distinct: dict[str, int] = {}
        which = np.array([distinct.setdefault(w, len(distinct)) for w in words], np.int64)[order]
        symbols = np.frombuffer("".join(distinct).encode("utf-32-le"), "<u4")
        bounds = np.cumsum([0, *map(len, distinct)])
        token = self.inside[symbols]
        token[bounds[1:] - 1] = self.last[symbols[bounds[1:] - 1]]
        ids, bounds = _gather(*self.index.encode(token, bounds), which)
        ends = bounds[np.cumsum(np.bincount(owner, minlength=len(pieces)))]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.bounds = np.concatenate([self.bounds, len(self.pool) + ends])
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column without nulls, and where each text's ids begin."""
        split = pc.ascii_split_whitespace(column)
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > _CACHED:
            self._forget()
            new = pieces
        if new:
            self._learn(new)
        known = np.array([self.known[p] for p in pieces], np.int64)
        ids, ends = _gather(self.pool, self.bounds, known[coded.indices.to_numpy()])
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


def token_texts(path: str) -> pa.Array:
    """The text of every token of a vocabulary file, by id."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    ids = stored["model"]["vocab"] | {t["content"]: t["id"] for t in stored["added_tokens"]}
    texts = np.full(max(ids.values()) + 1, "", object)
    texts[list(ids.values())] = list(ids)
    return pa.array(texts, pa.string())


def encoded(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """The token ids of every text: doc_id, n_tokens and ids, little-endian unsigned 32-bit
    numbers one after the other.  They are those of the tokenizers library without special
    tokens around the text; added tokens written in a text count as themselves.

    A null text is empty and has no tokens.  Repeated rows are encoded like any others.
    Texts are read whole at any length.  Only doc_id and text are read; an empty table gives
    no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(vocabulary_file)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for part in spans.slices(texts, _SLICE_BYTES):
                n_texts = part.last - part.first
                ids, bounds = vocabulary.encode(texts.slice(part.first, n_texts))
                ids = ids.astype("<u4").view(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, n_texts), pa.array(np.diff(bounds)),
                     spans.string_column(ids, np.ones(len(ids), bool), bounds * 4, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {kind}, n_tokens bigint, ids binary")


def decoded(encodings: DataFrame, vocabulary_file: str) -> DataFrame:
    """The text that token ids stand for, added to the rows of ``encoded`` as ``decoded``: the
    tokens, word-end marks included, with one blank between them.  No ids, or null, give
    an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_texts(vocabulary_file)
        for batch in batches:
            for part in spans.slices(batch.column("ids")):
                own = batch.slice(part.first, part.last - part.first)
                found = pa.ListArray.from_arrays(pa.array((part.bounds // 4).astype(np.int32)),
                                                 tokens.take(pa.array(part.data.view("<u4"))))
                yield pa.RecordBatch.from_arrays([*own.columns, pc.binary_join(found, " ")],
                                                 [*own.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encodings.schema)
    return encodings.mapInArrow(decode, f"{columns}, decoded string")


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded
    from them.  The vocabulary is the lower-case one in the folder that TOKENIZER_DIR names."""
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return decoded(encoded(load(spark, data_dir, "documents"), file), file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
