"""Periodic runs of words in texts: the same few words over and over.

Every run holds a Lyndon word as long as its period that begins the longest Lyndon word of
its position, in an order of the words or in the reverse order.  The first phase of a suffix
sorter that groups suffixes by these words yields them for all positions.  Each is then
extended to both sides for as long as words one period apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import spans

SHORTEST = 12


def lyndon_lengths(symbols: np.ndarray, descending: bool = False) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position, by grouping suffixes.

    Groups are handled from the greatest to the smallest.  A group's word is final when its
    turn comes; it is then appended to the words of the suffixes right before its members, which
    move to new groups just above their old ones."""
    size = len(symbols)
    order = np.argsort(-symbols if descending else symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order])) + 1
    members = [part.tolist() for part in np.split(order, cuts)]
    lower = list(range(-1, len(members) - 1))  # next smaller group of each
    upper = [*range(1, len(members)), -1]
    length = [1] * len(members)
    group = np.repeat(np.arange(len(members)), np.diff([0, *cuts, size]))[np.argsort(order)].tolist()
    # Handled positions form intervals; each knows its left end at its right end and the reverse.
    left, right = [-1] * (size + 1), [-1] * (size + 1)
    found = np.zeros(size, np.int64)
    current = len(members) - 1
    while current >= 0:
        own = [at for at in members[current] if group[at] == current]
        word = length[current]
        found[own] = word
        before: list[int] = []  # suffixes right before the members, and how many follow each
        times: list[int] = []
        for at in own:
            start = left[at - 1] if at and left[at - 1] >= 0 else at
            end = right[at + 1] if right[at + 1] >= 0 else at
            left[at] = right[at] = at
            left[end], right[start] = start, end
            if start:
                if before and before[-1] == start - 1:
                    times[-1] += 1
                else:
                    before.append(start - 1)
                    times.append(1)
        moved: dict[tuple[int, int], list[int]] = {}
        for at, n in zip(before, times):
            moved.setdefault((n, group[at]), []).append(at)
        for n, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, above = len(members), upper[old]
            members.append(moved[n, old])
            length.append(length[old] + n * word)
            lower.append(old)
            upper.append(above)
            upper[old], lower[above] = new, new
            for at in moved[n, old]:
                group[at] = new
        current = lower[current]
    return found


def _shared(data: bytes, a: int, b: int, most: int, step: int) -> int:
    """How many symbols agree from positions a and b on, going right (step 1) or left (-1),
    ``most`` at most.  Stretches of doubling length are compared as bytes."""
    done, size = 0, 8
    while done < most:
        size = min(size, most - done)
        if step > 0:
            x, y = (data[4 * (p + done):4 * (p + done + size)] for p in (a, b))
        else:
            x, y = (data[4 * (p - done - size + 1):4 * (p - done + 1)] for p in (a, b))
        if x == y:
            done += size
            size *= 2
        elif size == 1:
            break
        else:
            size //= 2
            most = min(most, done + 2 * size + 1)
    return done


def find_runs(symbols: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and period of every maximal run that is two periods and ``shortest``
    symbols long or longer, in order."""
    size = len(symbols)
    symbols = symbols.astype("<u4")
    data = symbols.tobytes()
    runs = set()
    for descending in (False, True):
        period = lyndon_lengths(symbols.astype(np.int64), descending)
        at = np.arange(size)
        # Without an equal word next to the root on either side there is nothing to extend.
        outside = np.append(symbols.astype(np.int64), -1)
        after = outside[np.minimum(at + period, size)] == symbols
        earlier = (at > 0) & (outside[at - 1] == outside[at + period - 1])
        reached: dict[int, int] = {}  # by period, where the last run ends
        for start in np.flatnonzero(after | earlier).tolist():
            own = int(period[start])
            if start + own <= reached.get(own, 0):
                continue
            right = start + own + _shared(data, start, start + own, size - start - own, 1)
            left = start - _shared(data, start - 1, start + own - 1, start, -1)
            if right - left >= 2 * own:
                reached[own] = right
                if right - left >= shortest:
                    runs.add((left, right - left, own))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _suspect(symbols: np.ndarray, bounds: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in which every word belongs to a passage of ``gram`` words that its text
    holds again.  Runs lie inside them from end to end."""
    total = len(symbols)
    text = spans.owner(bounds).astype(np.uint64)
    grams = spans.hash_windows(spans.mix(symbols.astype(np.uint64), text), gram)
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(grams), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = np.flatnonzero(again & (spans.room_after(bounds, total)[:len(grams)] >= gram))
    inside = np.append(spans.marked(total, first, first + gram), False)
    begins, ends = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    begins[1:] &= ~inside[:-2]
    cuts = bounds[(bounds > 0) & (bounds < total)]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def periodic_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Find the runs of every text and collapse them to one period.

    A run is a longest stretch of words in which words one period apart are equal, two periods
    and ``shortest`` words long or longer.  Words are what blanks and line breaks separate, taken
    as they are.  Returns one row per document: doc_id, n_words, runs (start, length and period of
    each, by start and period) and text, the words that stay joined by one blank: a word is
    dropped if it follows the first period of any run that holds it.

    A null or empty text has no words and no runs.  Repeated rows are treated like any others.
    Texts are read whole at any length.  Only doc_id and text are read; an empty table gives
    no rows.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for part in spans.slices(texts):
                n_texts = part.last - part.first
                words = spans.find_words(part.data, part.bounds, spans.RAW_WORD)
                split = pc.ascii_split_whitespace(texts.slice(part.first, n_texts)).flatten()
                coded = split.filter(pc.not_equal(split, "")).dictionary_encode()
                symbols = coded.indices.to_numpy()
                found = []
                for start, end in zip(*_suspect(symbols, words.bounds, -(-shortest // 2))):
                    if end - start >= shortest:
                        found += [(start + s, n, p) for s, n, p in find_runs(symbols[start:end], shortest)]
                found = np.array(found, np.int64).reshape(-1, 3)
                text = np.searchsorted(words.bounds, found[:, 0], "right") - 1
                gone = spans.marked(len(symbols), found[:, 0] + found[:, 2], found[:, 0] + found[:, 1])
                stay = np.flatnonzero(~gone)
                own = spans.owner(words.bounds)[stay]
                kept = spans.marked(len(part.data), words.starts[stay], words.ends[stay])
                between = words.ends[stay[:-1][own[1:] == own[:-1]]]
                data = part.data.copy()
                data[between], kept[between] = 32, True
                runs = pa.StructArray.from_arrays(
                    [pa.array(found[:, 0] - words.bounds[text]), pa.array(found[:, 1]), pa.array(found[:, 2])],
                    fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, n_texts), pa.array(np.diff(words.bounds)),
                     spans.list_column(runs, np.bincount(text, minlength=n_texts)),
                     spans.string_column(data, kept, part.bounds)],
                    ["doc_id", "n_words", "runs", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        collapse, f"doc_id {kind}, n_words bigint, "
                  "runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")
