"""Packing tokenised documents into training sequences of several lengths.

Documents go to the shortest context tier that holds them.  Each tier fills sequences of
its own length with whole documents first; gaps are filled with documents of shorter tiers
and, when none fits, by cutting one.  Full sequences are gathered into step groups of equal
token counts.  Every task packs its own share of the documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.sources.tables import load

TIERS = (512, 1024, 2048, 4096)
END_OF_DOCUMENT = 2
STEP_TOKENS = 1 << 18
_CACHED_PIECES = 1 << 21
_PIECES_A_TEXT = 256
_WAITING_TOKENS = 1 << 16

# The tokenizer never joins an ASCII letter with ASCII digits or punctuation, but for the
# apostrophe, so texts can be cut there as well as at blanks.
_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = True
_APART = np.zeros(256, bool)
_APART[0x21:0x7F] = True
_APART[0x27] = _APART[0x61:0x7B] = False


class PieceTokenizer:
    """Token ids of whole texts, where each distinct piece of text is encoded once.

    For vocabularies that drop blanks, fold case and mark the ends of words with </w>."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self.encode = tokenizer.encode_batch_fast
        self.added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        # A piece of ASCII letters is one word to the tokenizer, and only a word's last token
        # ends one, so many of them can be encoded as one text and told apart again.  Other
        # letters may be split when the tokenizer normalises them.
        single = np.fromiter((p.isascii() and p.isalpha() for p in pieces), bool, len(pieces))
        plain, other = np.flatnonzero(single), np.flatnonzero(~single)
        order = np.concatenate([plain, other])
        words = [pieces[k] for k in plain]
        texts = [" ".join(words[k:k + _PIECES_A_TEXT]) for k in range(0, len(words), _PIECES_A_TEXT)]
        found = [x.ids for x in self.encode(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        size = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        if len(size) != len(plain) or size.sum() != len(ids):
            raise ValueError(f"{len(plain)} words were encoded as {len(size)}: the vocabulary does not mark word ends")
        found = [x.ids for x in self.encode([pieces[k] for k in other], add_special_tokens=False)]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        size = np.concatenate([size, np.fromiter(map(len, found), np.int64)])
        hashes = hashes[order]
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice and the range of each text's ids."""
        raw = texts.data.tobytes()
        if any(token in raw for token in self.added):
            # Added tokens are found before a text is split, so these texts are encoded whole.
            whole = [raw[a:b].decode("utf-8") for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist())]
            found = [x.ids for x in self.encode(whole, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([0, *map(len, found)])
        data = spans.LOWER[texts.data]
        letter, apart = _LETTER[data], _APART[data]
        cut = np.flatnonzero((letter[1:] & apart[:-1]) | (apart[1:] & letter[:-1])) + 1
        words = spans.find_words(data, np.union1d(texts.bounds, cut), spans.RAW_WORD)
        hashes = spans.hash_spans(data, words.starts, words.ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(self.known) + len(new) > _CACHED_PIECES:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            self._learn(data, distinct[new], words.starts[first[new]], words.ends[first[new]])
        at = np.searchsorted(self.known, distinct)[which]
        size = self.size[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.at[at] - ends + size, size) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(words.starts, texts.bounds)]


class TierPacker:
    """Fills sequences of the tier lengths from documents that arrive one by one."""

    def __init__(self, tiers: tuple[int, ...], first_sequence: int, step_tokens: int):
        self.tiers, self.next, self.step_tokens = tiers, first_sequence, step_tokens
        self.waiting: list[list[tuple]] = [[] for _ in tiers]  # by length, shortest first
        self.tokens = [0] * len(tiers)
        self.steps = [(first_sequence + k, 0) for k in range(len(tiers))]

    def _put(self, piece: tuple) -> None:
        """piece: length, document number, start, document."""
        tier = next(k for k, size in enumerate(self.tiers) if piece[0] <= size)
        insort(self.waiting[tier], piece, key=lambda p: p[:3])
        self.tokens[tier] += piece[0]

    def _take(self, tier: int, most: int) -> tuple | None:
        """The longest waiting piece of a tier that has ``most`` tokens or fewer."""
        k = bisect_right(self.waiting[tier], most, key=lambda p: p[0])
        if not k:
            return None
        self.tokens[tier] -= self.waiting[tier][k - 1][0]
        return self.waiting[tier].pop(k - 1)

    def _fill(self, tier: int, size: int) -> Iterator[tuple]:
        """One sequence of ``size`` tokens: document, start, length, sequence, offset,
        tier and step group of each piece."""
        group, used = self.steps[tier]
        if used >= self.step_tokens:
            group, used = self.next, 0
        self.steps[tier] = group, used + size
        offset = 0
        while offset < size:
            gap = size - offset
            piece = next((p for k in range(tier, -1, -1) if (p := self._take(k, gap))), None)
            if piece is None:
                source = next(k for k in range(len(self.tiers)) if self.waiting[k])
                length, number, start, document = self._take(source, self.tiers[-1])
                self._put((length - gap, number, start + gap, document))
                piece = gap, number, start, document
            yield piece[3], piece[2], piece[0], self.next, offset, size, group
            offset += piece[0]
        self.next += 1

    def add(self, number: int, length: int, document) -> Iterator[tuple]:
        start, longest = 0, self.tiers[-1]
        while length - start > longest:
            self._put((longest, number, start, document))
            start += longest
        self._put((length - start, number, start, document))
        for tier, size in enumerate(self.tiers):
            while self.tokens[tier] >= max(size, _WAITING_TOKENS):
                yield from self._fill(tier, size)

    def finish(self) -> Iterator[tuple]:
        """What is left, in sequences of the longest tier and then of powers of two."""
        left, last = sum(self.tokens), len(self.tiers) - 1
        while left:
            size = min(self.tiers[-1], 1 << (left.bit_length() - 1))
            yield from self._fill(last, size)
            left -= size


def packed(documents: DataFrame, tokenizer_file: str, tiers: tuple[int, ...] = TIERS,
           end_id: int = END_OF_DOCUMENT, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into full sequences.  The vocabulary must
    be one that ``PieceTokenizer`` can read.

    Sequences are as long as one of ``tiers`` (powers of two); the last of a task are
    shorter powers of two, so no padding is needed.  Returns one row per piece: doc_id,
    start and length in the document's ids, doc_tokens, sequence_id, offset, the sequence's
    length, its step_group (sequences of one length and about ``step_tokens`` tokens that
    make an optimiser step) and ids as little-endian unsigned 32-bit numbers.

    A null or empty text is the end id alone.  Repeated rows are packed like any others.
    Only doc_id and text are read; an empty table gives no rows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length",
               "step_group", "ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = PieceTokenizer(tokenizer_file)
        packer = TierPacker(tiers, TaskContext.get().partitionId() << 40, step_tokens)
        end = np.array([end_id], np.uint32)
        number = 0

        def rows(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            document, start, length, sequence, offset, size, group = zip(*pieces)
            return pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in document], id_type), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array([len(d[1]) for d in document], pa.int64()),
                 pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(size, pa.int32()),
                 pa.array(group, pa.int64()),
                 pa.array([d[1][a:a + n].tobytes() for d, a, n in zip(document, start, length)], pa.binary())],
                columns)

        id_type = None
        for batch in batches:
            id_type = batch.column("doc_id").type
            for part in spans.slices(batch.column("text")):
                ids, bounds = tokenize(part)
                names = batch.column("doc_id").slice(part.first, part.last - part.first).to_pylist()
                done = []
                for k, name in enumerate(names):
                    own = np.concatenate([ids[bounds[k]:bounds[k + 1]], end])
                    done += packer.add(number, len(own), (name, own))
                    number += 1
                if done:
                    yield rows(done, id_type)
        if done := list(packer.finish()):
            yield rows(done, id_type)

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
              "offset bigint, sequence_length int, step_group bigint, ids binary")


def packed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in packed sequences, with a checksum of each piece's ids.
    The vocabulary is the lower-case one in the folder that TOKENIZER_DIR names."""
    pieces = packed(load(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length", "step_group")
