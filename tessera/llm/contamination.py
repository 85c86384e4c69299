"""Finding benchmark passages in training documents.

A document is searched for windows of consecutive benchmark words.  A window can only
occur where all of its word shingles occur, so it is enough to look for one: the
shingle that is rarest in the collection.  Joining on that prefix gives few candidates;
the length and position of the shingle bound where the window could lie, and the words
there are compared with the window's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.store import written
from tessera.sources.tables import load

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_SHARE = 0.05
# Size of the filter that tells which shingles are worth looking up: 2 MB on every
# executor, whatever the size of the benchmark.
FILTER_BITS = 1 << 24


def _read(texts: spans.Texts) -> tuple[np.ndarray, spans.Words, np.ndarray]:
    lower = spans.LOWER[texts.data]
    words = spans.find_words(lower, texts.bounds, spans.NORMAL_WORD)
    return lower, words, spans.hash_spans(lower, words.starts, words.ends)


def _shingles(hashes: np.ndarray, room: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all shingles of ``size`` words."""
    found = spans.hash_windows(hashes, size)
    at = np.flatnonzero(room[:len(found)] >= size)
    return at, spans.mix(found[at], np.uint64(size))


def _joined(lower: np.ndarray, words: spans.Words, first: int, last: int) -> str:
    """Words first..last of a slice, joined by one blank."""
    raw = lower[words.starts[first]:words.ends[last - 1]]
    blanked = np.where(spans.NORMAL_WORD[raw], raw, 32).astype(np.uint8).tobytes()
    return b" ".join(blanked.split()).decode("utf-8", "replace")


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every window of every item: item, its window number, n_words, words and the
    shingles with their offsets.  An item shorter than a window is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in spans.slices(batch.column("text")):
                lower, words, hashes = _read(texts)
                for k in range(len(texts.bounds) - 1):
                    lo, hi = int(words.bounds[k]), int(words.bounds[k + 1])
                    size = min(window_words, hi - lo)
                    if not size:
                        continue
                    grams = min(SHINGLE_WORDS, size)
                    own = hashes[lo:hi]
                    _, found = _shingles(own, np.arange(hi - lo, 0, -1), grams)
                    found = found.view(np.int64).tolist()
                    item = batch.column("item")[texts.first + k].as_py()
                    for s in range(hi - lo - size + 1):
                        rows.append({"item": item, "number": s, "n_words": size,
                                     "words": _joined(lower, words, lo + s, lo + s + size),
                                     "grams": grams, "shingles": found[s:s + size - grams + 1]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("item", pa.string()), ("number", pa.int32()), ("n_words", pa.int32()),
                 ("words", pa.string()), ("grams", pa.int32()), ("shingles", pa.list_(pa.int64()))]))

    return items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                        F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "item string, number int, n_words int, words string, grams int, shingles array<bigint>")


class ShingleFilter:
    """A bitmap of fixed size that holds a set of shingles: no false negatives, and the
    false positives only cost a row in a later join."""

    def __init__(self, shingles: DataFrame, column: str):
        bit = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1
        blocks = (shingles.select(bit.alias("bit"))
                  .groupBy(F.expr("bitmap_bucket_number(bit)").alias("block"))
                  .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect())
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for row in blocks:
            part = np.frombuffer(row.bits, np.uint8)
            bits[(row.block - 1) * len(part):row.block * len(part)] = part
        self.shared = shingles.sparkSession.sparkContext.broadcast(bits)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the hashes that may be in the set."""
        bit = hashes & np.uint64(FILTER_BITS - 1)
        byte = self.shared.value[(bit >> np.uint64(3)).astype(np.int64)]
        return np.flatnonzero((byte >> (bit & np.uint64(7)).astype(np.uint8)) & 1)


def _shingle_counts(documents: DataFrame, wanted: ShingleFilter, sizes: list[int]) -> DataFrame:
    """How often each wanted shingle occurs in the documents: shingle, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in spans.slices(batch.column("text")):
                _, words, hashes = _read(texts)
                room = spans.room_after(words.bounds, len(hashes))
                for size in sizes:
                    _, found = _shingles(hashes, room, size)
                    found, n = np.unique(found[wanted.hits(found)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([spans.signed(found), pa.array(n)], ["shingle", "n"])

    return (documents.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")))


def _document_candidates(documents: DataFrame, wanted: ShingleFilter, sizes: list[int],
                         window_words: int) -> DataFrame:
    """Per document: doc_id, n_words and the places where a wanted shingle occurs, each
    with the words around it that a window could cover."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in spans.slices(batch.column("text")):
                lower, words, hashes = _read(texts)
                room = spans.room_after(words.bounds, len(hashes))
                at, shingle, grams = [], [], []
                for size in sizes:
                    place, found = _shingles(hashes, room, size)
                    hit = wanted.hits(found)
                    at.append(place[hit])
                    shingle.append(found[hit])
                    grams.append(np.full(len(hit), size))
                at, shingle, grams = map(np.concatenate, (at, shingle, grams))
                order = np.argsort(at, kind="stable")
                at, shingle, grams = at[order], shingle[order], grams[order]
                text = np.searchsorted(words.bounds, at, "right") - 1
                reach = window_words - grams
                first = np.maximum(words.bounds[text], at - reach)
                last = np.minimum(words.bounds[text + 1], at + window_words)
                context = [_joined(lower, words, a, b)
                           for a, b in zip(first.tolist(), last.tolist())]
                places = pa.StructArray.from_arrays(
                    [spans.signed(shingle), pa.array((at - words.bounds[text]).astype(np.int32)),
                     pa.array((at - first).astype(np.int32)), pa.array(context, pa.string())],
                    ["shingle", "at", "before", "context"])
                n_texts = texts.last - texts.first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, n_texts),
                     pa.array(np.diff(words.bounds)),
                     spans.list_column(places, np.bincount(text, minlength=n_texts))],
                    ["doc_id", "n_words", "places"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id {kind}, n_words bigint, "
                "places array<struct<shingle: bigint, at: int, before: int, context: string>>")


def _covered(windows: str) -> str:
    """SQL for the number of words that a sorted array of (start, n_words) covers."""
    return f"""aggregate({windows}, named_struct('upto', 0, 'n', 0L), (done, w) -> named_struct(
        'upto', greatest(done.upto, w.start + w.n_words),
        'n', done.n + greatest(0, w.start + w.n_words - greatest(done.upto, w.start))), done -> done.n)"""


def benchmark_overlap(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                      min_share: float = MIN_HIT_SHARE) -> DataFrame:
    """Which benchmark items' windows occur in each document, and how many words they hit.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Returns one row per document: doc_id, n_words, n_hit, n_items, item_ids
    (sorted as strings) and contaminated, which holds when some words are hit and they
    make up ``min_share`` of the document or more.

    A null or empty text has no words and is clean.  Repeated items count once; an item
    without an id counts under the empty id.  Rows that share a doc_id, or have none, are
    told apart by their texts.  An empty table on either side gives clean documents or no rows.
    """
    documents = documents.select(F.struct("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash")).alias("doc_id"),
                                 "text")
    windows = written(benchmark_windows(items, window_words), "benchmark-windows")
    sizes = [r.grams for r in windows.select("grams").distinct().collect()] or [SHINGLE_WORDS]
    shingles = windows.select("item", "number", "n_words", "words",
                              F.posexplode("shingles").alias("offset", "shingle"))
    counts = _shingle_counts(documents, ShingleFilter(shingles, "shingle"), sizes)
    rarest = (shingles.join(counts, "shingle").groupBy("item", "number", "n_words", "words")
              .agg(F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
              .select("item", "n_words", "words", "rarest.shingle", "rarest.offset"))
    rarest = written(rarest, "benchmark-prefixes")
    found = written(_document_candidates(documents, ShingleFilter(rarest, "shingle"), sizes,
                                         window_words), "document-places")
    start = F.col("before") - F.col("offset")
    hits = (found.select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*")
            .join(rarest, "shingle").where(start >= 0)
            .where(F.expr("array_join(slice(split(context, ' '), before - offset + 1, n_words), ' ')")
                   == F.col("words"))
            .groupBy("doc_id")
            .agg(F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"),
                                                     "n_words"))).alias("windows"),
                 F.array_sort(F.collect_set("item")).alias("item_ids"))
            .select(F.col("doc_id").alias("hit_id"), F.expr(_covered("windows")).alias("n_hit"), "item_ids"))
    none = F.array().cast("array<string>")
    return (found.select("doc_id", "n_words")
            .join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"))
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= min_share))
                    .alias("contaminated")))


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination report of all documents, with a digest of the items found."""
    found = benchmark_overlap(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        "contaminated")
