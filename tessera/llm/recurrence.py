"""Where windows of a fixed length occur more than once in a collection.

A window is ``width`` consecutive units (words or bytes) of one text.  Comparing all
windows would move many times the input, so shorter strings are compared first, and only
where those recur are longer ones looked at:

1. Every window has an anchor: the short gram in it with the smallest hash.  Equal
   windows have equal anchors at the same place.  Neighbouring windows mostly share an
   anchor and form a run, so only one row per run is counted.
2. Runs whose anchor occurs once hold no repeated window.  Of the others, those whose
   whole stretch of text occurs again are repeated from end to end.
3. What is left, the runs at the edges of a repeated passage, is cut into shorter runs.
   The windows of one run share a core, which is longer the shorter the run is, and the
   core takes the anchor's part in the second step.  At the last length a run is a single
   window and its own core.

Counts are combined inside each task before any shuffle, so a passage that a third of
all texts share costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.store import written

_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


class Units(NamedTuple):
    """A slice of texts as units: hashes of ``have`` units from each position on, the
    range of units of each text, and the units as raw bytes of ``size`` each."""
    hashes: np.ndarray
    have: int
    bounds: np.ndarray
    raw: np.ndarray
    size: int


def as_bytes(texts: spans.Texts) -> Units:
    return Units(spans.eight_bytes(texts.data), 8, texts.bounds, texts.data, 1)


def as_words(texts: spans.Texts) -> Units:
    words = spans.find_words(texts.data, texts.bounds, spans.RAW_WORD)
    hashes = spans.hash_spans(texts.data, words.starts, words.ends)
    return Units(hashes, 1, words.bounds, hashes.view(np.uint8), 8)


def _runs(units: Units, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, units from the first window's start to the anchor,
    anchor hash and stretch hash of each run."""
    total = int(units.bounds[-1])
    grams = spans.hash_windows(units.hashes, gram, units.have)[:max(0, total - gram + 1)]
    least = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    have, reach = 1, width - gram + 1
    while have < reach and len(least):
        step = min(have, reach - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = np.flatnonzero(spans.room_after(units.bounds, total)[:len(least)] >= width)
    anchor = (least[at] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool),
                                         (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)]))
    count = np.diff(np.append(new, len(at)))
    first = at[new]
    stretch = spans.hash_spans(units.raw, first * units.size, (first + count - 1 + width) * units.size)
    return first, count, anchor[new] - first, grams[anchor[new]], stretch


def _shorter_runs(units: Units, width: int, core: int, first: np.ndarray, count: np.ndarray,
                  lead: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs cut so that the windows of each share ``core`` units: the run it comes from,
    and then the same as for runs.  Cuts lie at fixed distances from the anchor, so equal
    windows fall in runs with equal cores."""
    reach = width - core + 1
    run = np.repeat(np.arange(len(first)), count)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    start, ahead = first[run] + nth, lead[run] - nth
    part = ahead // reach
    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(run)), bool),
                                         (run[1:] != run[:-1]) | (part[1:] != part[:-1])]))
    size = np.diff(np.append(new, len(run)))
    begin, ahead = start[new], ahead[new]
    cores = spans.hash_windows(units.hashes, core, units.have)
    windows = spans.hash_windows(units.hashes, width, units.have)
    # The first and the last window overlap, so the two make up the stretch.
    stretch = spans.mix(spans.mix(windows[begin], windows[begin + size - 1]), size.astype(np.uint64))
    return run[new], begin, size, ahead, cores[begin + ahead - part[new] * reach], stretch


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text and a row key.  Rows that agree in both get one key, which is right
    here: what holds for one of them holds for the other."""
    text = F.col("text").cast("string")
    return documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))


RUN = "anchor bigint, stretch bigint, key bigint, first int, count int, lead int, times int"


def _settle(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated from end to end, and for each text the runs that may hold
    some repeated windows.  ``times`` tells how often a run is known to occur (2: or more);
    those known to be repeated only serve to find others."""
    # Equal stretches have equal anchors, so the stretch alone is the key, and a common
    # anchor is spread over many tasks.
    stretches = written(
        runs.groupBy("stretch").agg(F.min("anchor").alias("anchor"), F.sum("times").alias("times"),
                                    F.min("key").alias("any_key")), f"{name}-stretches")
    whole = (runs.where("times = 1").join(stretches.where("times > 1").select("stretch"), "stretch", "left_semi")
             .select("key", "first", "count"))
    mixed = stretches.groupBy("anchor").count().where("count > 1").select("anchor")
    mixed = stretches.join(mixed, "anchor", "left_semi").select(
        "stretch", F.least("times", F.lit(2)).cast("int").alias("times"), "any_key")
    left = (runs.drop("times").join(written(mixed, f"{name}-mixed"), "stretch")
            .where(F.col("key") == F.col("any_key"))
            .groupBy("key").agg(F.collect_list(F.struct("first", "count", "lead", "times")).alias("runs")))
    return whole, left


def repeated_spans(texts: DataFrame, read: Callable[[spans.Texts], Units], width: int,
                   lengths: Sequence[int]) -> DataFrame:
    """Runs of window starts, ``first`` and the ``count`` from there on, whose windows all
    occur elsewhere too (in the same text or another).

    ``texts`` has key and text.  ``lengths`` are the lengths compared before ``width``, in
    increasing order; the first is that of the anchors.  Returns key and spans, an array
    of (first, count), for the texts that have any.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                units = read(part)
                first, count, lead, anchor, stretch = _runs(units, width, lengths[0])
                text = np.searchsorted(units.bounds, first, "right") - 1
                yield rows(batch, part, units, text, first, count, lead, anchor, stretch, np.ones(len(first)))

    def shorten(core: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in spans.slices(batch.column("text")):
                    units = read(part)
                    own = batch.column("runs").slice(part.first, part.last - part.first)
                    text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
                    first, count, lead, times = (
                        own.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4))
                    run, *found = _shorter_runs(units, width, core, first + units.bounds[text], count, lead)
                    yield rows(batch, part, units, text[run], *found, times[run])

        return cut

    def rows(batch, part, units, text, first, count, lead, anchor, stretch, times) -> pa.RecordBatch:
        small = lambda values: pa.array(values.astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [spans.signed(anchor), spans.signed(stretch), batch.column("key").take(pa.array(text + part.first)),
             small(first - units.bounds[text]), small(count), small(lead), small(times)],
            ["anchor", "stretch", "key", "first", "count", "lead", "times"])

    runs = texts.select("key", "text").mapInArrow(find, RUN)
    runs = written(runs.join(runs.groupBy("anchor").count().where("count > 1").select("anchor"),
                             "anchor", "left_semi"), "shared-anchors")
    found, left = _settle(runs, "anchor")
    for core in lengths[1:]:
        runs = texts.join(left, "key").select("key", "text", "runs").mapInArrow(shorten(core), RUN)
        whole, left = _settle(written(runs, "shorter-runs"), "core")
        found = found.union(whole)
    single = written(texts.join(left, "key").select("key", "text", "runs").mapInArrow(shorten(width), RUN)
                     .select("stretch", "key", "first", "count", "times"), "single-windows")
    again = single.groupBy("stretch").agg(F.sum("times").alias("n")).where("n > 1").select("stretch")
    alone = single.where("times = 1").join(again, "stretch", "left_semi").select("key", "first", "count")
    return found.union(alone).groupBy("key").agg(F.collect_list(F.struct("first", "count")).alias("spans"))


def covered(units: Units, found: pa.ListArray, width: int) -> np.ndarray:
    """A mask of the slice's units that lie in a repeated window."""
    found = found.fill_null([]) if found.null_count else found
    text = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False))
    first, count = (found.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(2))
    first = first + units.bounds[text]
    return spans.marked(int(units.bounds[-1]), first, first + count - 1 + width)
