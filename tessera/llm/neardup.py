"""Groups of documents that are copies of each other up to small edits.

A document is sketched by order min-hashing: of all its five-word shingles, each labelled
with its occurrence number, a few with the smallest hashes are taken and kept in text
order.  Two documents agree on such a sample with a probability that falls with their edit
distance, not only with the words they share.  Documents that agree on any of a dozen
samples are compared by alignment.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.components import components
from tessera.llm.recurrence import keyed
from tessera.llm.store import written
from tessera.sources.tables import load

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SAMPLES = 14
SAMPLE_SIZE = 3
SMALL_BUCKET = 64
PART_TEXTS = 1000
OPENING = 8
BINS = 1 << 18
_TOP, _LOW = np.uint64(2**64 - 1), np.uint64(0xFFFFFFFF)


def _shingles(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingle hashes of a slice and their range in each text.  Of a
    shingle's occurrences the 1st, 2nd, 4th, 8th and so on count, so that a phrase repeated
    hundreds of times does not outweigh the rest of a text.  A text of fewer words than a
    shingle has one, made of all its words."""
    lower = spans.LOWER[texts.data]
    words = spans.find_words(lower, texts.bounds, spans.NORMAL_WORD)
    hashes = spans.hash_spans(lower, words.starts, words.ends)
    n_words = np.diff(words.bounds)
    text = spans.owner(words.bounds)
    room = spans.room_after(words.bounds, len(hashes))
    grams = np.zeros(len(hashes), np.uint64)
    full = spans.hash_windows(hashes, SHINGLE_WORDS)
    grams[:len(full)] = full
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    at = words.bounds[short]
    grams[at] = spans.hash_spans(hashes.view(np.uint8), at * 8, words.bounds[short + 1] * 8)
    whole = np.zeros(len(hashes), bool)
    whole[at] = True
    stay = (room >= SHINGLE_WORDS) | whole
    grams, text = grams[stay], text[stay]
    in_text = spans.mix(grams, text.astype(np.uint64))
    order = np.argsort(in_text, kind="stable")
    ordered = in_text[order]
    new = np.concatenate([np.ones(min(1, len(order)), bool), ordered[1:] != ordered[:-1]])
    place = np.arange(len(order))
    nth = np.empty(len(order), np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    stay = nth & (nth + np.uint64(1)) == 0
    return spans.mix(grams, nth)[stay], np.searchsorted(text[stay], np.arange(len(n_words) + 1))


def _samples(labelled: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each text and sample: the shingles drawn, in text order."""
    out = np.zeros((len(bounds) - 1, SAMPLES), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    starts = bounds[filled]
    place = np.arange(len(labelled), dtype=np.uint64)
    for k in range(SAMPLES):
        rank = (spans.mix(labelled, np.uint64(k + 1)) & ~_LOW) | place
        drawn = []
        for _ in range(SAMPLE_SIZE):
            least = np.minimum.reduceat(rank, starts)
            drawn.append(np.where(least == _TOP, _LOW, least & _LOW))
            rank[(least & _LOW)[least != _TOP].astype(np.int64)] = _TOP
        drawn = np.sort(np.stack(drawn), axis=0)
        bucket = np.full(len(filled), k, np.uint64)
        for at in drawn:
            some = at != _LOW
            bucket = spans.mix(bucket, np.where(some, labelled[np.where(some, at, 0).astype(np.int64)], _TOP))
        out[filled, k] = bucket
    return out


def _sketches(texts: DataFrame) -> DataFrame:
    """key, content (equal for texts of the same words), number of shingles and buckets of
    each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                labelled, bounds = _shingles(part)
                content = spans.hash_spans(labelled.view(np.uint8), bounds[:-1] * 8, bounds[1:] * 8)
                found = _samples(labelled, bounds)
                count = np.where(np.diff(bounds) > 0, SAMPLES, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(part.first, len(count)), spans.signed(content),
                     pa.array(np.diff(bounds)), spans.list_column(spans.signed(found[count > 0].ravel()), count)],
                    ["key", "content", "size", "buckets"])

    return texts.select("key", "text").mapInArrow(
        sketch, "key bigint, content bigint, size bigint, buckets array<bigint>")


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles over all shingles of two texts, where only those count that one
    alignment can match.  Two texts as similar as ``least`` match near the diagonal, so
    pairs outside that band are left out; 0 if the lengths alone rule it out."""
    both = len(a) + len(b)
    needed = least * both / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    order = np.argsort(b)
    ordered = b[order]
    at = np.minimum(np.searchsorted(ordered, a), len(b) - 1)
    mine = np.flatnonzero(ordered[at] == a)
    other = order[at[mine]]
    other = other[np.abs(mine - other) <= max(len(a), len(b)) - needed]
    if (np.diff(other) > 0).all():
        matched = len(other)
    else:
        ends: list[int] = []
        for place in other.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        matched = len(ends)
    return matched / (both - matched) if both > matched else 1.0


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of contents whose texts are similar enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for first in range(0, len(batch), 256):
                piece = batch.slice(first, 256)
                sides = []
                for side in ("text_a", "text_b"):
                    own = []
                    for part in spans.slices(piece.column(side)):
                        labelled, bounds = _shingles(part)
                        own += np.split(labelled, bounds[1:-1])
                    sides.append(own)
                good += [similarity(a, b, least) >= least for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda x: texts.select(F.col("content").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(align, "a bigint, b bigint")


def _centre_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of every text in a bucket with two centres, unless both are in one class
    already, so a bucket of any size gives at most two pairs a text.  One centre is the text
    that shares most samples with others, usually the original of its copies; the other is
    the first one in a random order."""
    order = F.xxhash64(F.lit(turn))
    members = members.withColumn("place", F.col("content").bitwiseXOR(order))
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("shared", "place", "class")).alias("high"), F.min(F.struct("place", "class")).alias("low"))
    centres = centres.select("bucket", F.explode(F.array(
        F.struct("high.place", "high.class"), F.struct("low.place", "low.class"))).alias("centre"))
    centres = centres.select("bucket", F.col("centre.place").bitwiseXOR(order).alias("centre"),
                             F.col("centre.class").alias("other"))
    return (members.join(centres, "bucket").where("class <> other")
            .select(F.least("content", "centre").alias("a"), F.greatest("content", "centre").alias("b")).distinct())


def _mixed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The buckets that hold several classes: bucket, content, shared, class and n, the
    number of texts in the bucket.  Only these can still join any."""
    placed = members.join(classes.withColumnRenamed("node", "content"), "content", "left").select(
        "bucket", "content", "shared", F.coalesce("root", "content").alias("class"))
    mixed = (placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                          F.count(F.lit(1)).alias("n")).where("low <> high").select("bucket", "n"))
    return written(placed.join(mixed, "bucket"), "mixed-buckets")


def _bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs of texts in small buckets that are not in one class."""
    few = members.select("bucket", "content", "class")
    other = few.select("bucket", F.col("content").alias("b"), F.col("class").alias("other"))
    return (few.join(other, "bucket").where("content < b and class <> other")
            .select(F.col("content").alias("a"), "b").distinct())


def _bins(labelled: np.ndarray) -> np.ndarray:
    return (labelled % np.uint64(BINS)).astype(np.int64)


def _rarest(texts: DataFrame, least: float) -> DataFrame:
    """content, class, size, place and shingle: the rarest shingles of each text, those that few of
    these texts hold first.  A text as similar as ``least`` to another shares one of them with it.

    Any order of the shingles that is the same for all texts gives all such pairs; rare ones first
    give few others.  So shingles are counted in a fixed number of bins, which every task can hold,
    and only the rarest of each text leave the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BINS, np.int64)
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                held += np.bincount(_bins(_shingles(part)[0]), minlength=BINS)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["bin", "n"])

    counted = texts.select("text").mapInArrow(count, "bin bigint, n bigint").groupBy("bin").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    held = np.zeros(BINS, np.int64)
    held[found.column("bin").to_numpy()] = found.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(held)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                labelled, bounds = _shingles(part)
                size, text = np.diff(bounds), spans.owner(bounds)
                n = shared.value[_bins(labelled)]
                order = np.lexsort((labelled, n, text))
                place = np.arange(len(order)) - bounds[text]
                # A shingle that is alone in its bin is in no other text.
                stay = (place <= np.floor(size * (1 - least) + 1e-6)[text]) & (n[order] > 1)
                text, place = text[stay], place[stay]
                own = batch.select(["content", "class"]).take(pa.array(text + part.first))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(size[text]), pa.array(place), spans.signed(labelled[order[stay]])],
                    ["content", "class", "size", "place", "shingle"])

    return texts.select("content", "class", "text").mapInArrow(
        choose, "content bigint, class bigint, size bigint, place bigint, shingle bigint")


def _group_pairs(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """All pairs of texts of large buckets that are not in one class and may be similar enough.

    The first shingle that two texts share, from the rarest on, bounds how many they share in all.
    Of each shingle's texts, those outside its largest class are compared with the others, in
    parts of bounded size, so texts that are in one class already cost nothing."""
    texts = written(texts.join(members.select("content", "class").distinct(), "content"), "group-texts")
    rare = written(_rarest(texts, least), "rarest-shingles")
    mixed = (rare.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("shingle").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n"))
             .where("n > main.n")
             .select("shingle", F.col("main.class").alias("main"),
                     F.ceil((F.col("n") - F.col("main.n")) / PART_TEXTS).alias("parts")))
    rare = rare.join(mixed, "shingle")
    few = rare.where("class <> main").withColumn("part", F.pmod("content", "parts"))
    every = rare.select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                        F.col("content").alias("other"), F.col("class").alias("other_class"),
                        F.col("size").alias("other_size"), F.col("place").alias("other_place"))
    shared = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    needed = (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-6
    return (few.join(every, ["shingle", "part"]).where((F.col("class") != F.col("other_class")) & (shared >= needed))
            .select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct())


def near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Classes of documents linked by near-duplicate pairs.

    Two documents are linked when the five-word shingles that an alignment of their texts
    matches make up ``min_similarity`` of all their shingles (repeats count less and less).
    Case and punctuation don't count.  Returns one row per document: doc_id, class_id (the smallest doc_id of its
    class), class_size, key (a hash of doc_id and text) and class_key, the key of the row that stands for its class.

    Texts of fewer than five words are only equal to texts of the same words, and texts
    without words (null, empty) form one class.  Rows without a doc_id take part; a class
    that has no other rows has a null class_id.  Only doc_id and text are read; an empty
    table gives no rows.

    In each bucket every text is first compared with two texts only, so a group of thousands
    of near copies costs a few comparisons a text.  An eighth of the buckets is searched first,
    then all that still hold several classes.  Of texts that share a small bucket but no class,
    all pairs are compared.  Of those in large buckets, all pairs are that share enough of their
    rarest shingles; no other pair can be similar enough.  So no pair that shares a bucket is left
    out, whatever the size of its group.
    """
    texts = keyed(documents)
    sketches = written(_sketches(texts), "sketches")
    chosen = sketches.groupBy("content").agg(F.min("key").alias("key"))
    shared = lambda rows: rows.join(rows.groupBy("bucket").count().where("count > 1").select("bucket"),
                                    "bucket", "left_semi")
    members = written(
        sketches.join(chosen, ["content", "key"], "left_semi")
        .select("content", "size", F.explode("buckets").alias("bucket")).distinct(), "bucket-members")
    # Texts that share one passage often agree on one sample; near copies agree on more.
    two = F.expr("""flatten(transform(buckets, (x, i) ->
        transform(slice(buckets, i + 2, size(buckets)), y -> xxhash64(x, y))))""")
    members = (shared(members).groupBy("content", "size")
               .agg(F.array_sort(F.collect_list("bucket")).alias("buckets"))
               .select("content", "size", F.size("buckets").alias("shared"), F.explode(two).alias("bucket")))
    # Similar texts are of similar length: they share one of two neighbouring length bands.
    band = F.floor(F.log("size") / -math.log(min(min_similarity, 0.99)))
    members = (members.select("content", "shared", "bucket", F.explode(F.array(band, band + 1)).alias("band"))
               .select("content", "shared", F.xxhash64("bucket", "band").alias("bucket")))
    members = written(shared(written(members, "bucket-pairs")), "shared-buckets")
    wanted = chosen.join(members.select("content").distinct(), "content", "left_semi")
    texts_of = written(texts.join(wanted, "key").select("content", "text").dropDuplicates(["content"]),
                       "candidate-texts")
    # Near copies share most of their buckets, so an eighth of those links nearly all of
    # them; the other buckets are only searched where they still hold several classes.
    opening = members.where(F.pmod("bucket", F.lit(OPENING)) == 0).withColumn("class", F.col("content"))
    pairs = written(_centre_pairs(opening, 0), "pairs")
    links = written(_similar(pairs, texts_of, min_similarity), "similar-pairs")
    classes, tested = components(links), pairs
    for step in ("all", "small", "large"):
        members = _mixed(members, classes)
        if step == "all":
            pairs = _centre_pairs(members, 1)
        elif step == "small":
            pairs = _bucket_pairs(members.where(F.col("n") <= SMALL_BUCKET))
        else:
            members = members.where(F.col("n") > SMALL_BUCKET)
            if members.isEmpty():
                continue
            pairs = _group_pairs(members, texts_of, min_similarity)
        pairs = written(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        links = links.union(written(_similar(pairs, texts_of, min_similarity), "similar-pairs"))
        classes, tested = components(links), tested.union(pairs)
    placed = (sketches.select("key", "content")
              .join(classes.withColumnRenamed("node", "content"), "content", "left")
              .select("key", F.coalesce("root", "content").alias("class")).distinct())
    rows = written(documents.select("doc_id", F.xxhash64("doc_id", F.col("text").cast("string")).alias("key"))
                   .join(placed, "key").select("doc_id", "key", "class"), "document-classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")).alias("first")
    return (rows.join(rows.groupBy("class").agg(first, F.count(F.lit(1)).alias("class_size")), "class")
            .select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size", rows["key"],
                    F.col("first.key").alias("class_key")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(load(spark, data_dir, "documents")).select("doc_id", "class_id", "class_size")
