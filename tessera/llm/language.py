"""Language identification, also for texts that switch language.

The model learns how often four-byte grams occur in the words of each language and which
scripts a language is written in.  A word's script narrows the languages it can belong to;
its grams score each of them.  The labels of a text's words are the best path through
those scores when every switch of language costs a penalty, so single odd words don't count
and longer passages in another language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.sources.tables import load

GRAM_BUCKETS = 1 << 16
TRAINING_ROWS = 20_000
SWITCH_PENALTY = 20.0
UNKNOWN = "und"

# First code point and name of the Unicode ranges that tell scripts apart.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"),
    (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]
_FIRST = np.array([first for first, _ in SCRIPT_RANGES])
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = _LETTER[0x80:] = True


def _words(texts: spans.Texts) -> tuple[spans.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, script of each, and the gram bucket of each letter with the range of buckets
    of each word."""
    lower = spans.LOWER[texts.data]
    words = spans.find_words(lower, texts.bounds, _LETTER)
    size = words.ends - words.starts
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    letters = np.repeat(words.starts - ends + size, size) + np.arange(total)
    blanked = np.full(len(lower) + 1, 32, np.uint8)  # a blank before the first letter
    blanked[1:][letters] = lower[letters]
    grams = spans.eight_bytes(blanked)[letters].astype(np.uint32)  # from the letter before
    buckets = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BUCKETS.bit_length() + 1)
    head = spans.eight_bytes(lower)[words.starts]
    byte = [((head >> np.uint64(8 * k)) & np.uint64(0xFF)).astype(np.int64) for k in range(4)]
    tail = [b & 0x3F for b in byte]
    point = np.select(
        [byte[0] < 0x80, byte[0] < 0xE0, byte[0] < 0xF0],
        [byte[0], (byte[0] & 0x1F) << 6 | tail[1], (byte[0] & 0x0F) << 12 | tail[1] << 6 | tail[2]],
        (byte[0] & 0x07) << 18 | tail[1] << 12 | tail[2] << 6 | tail[3])
    script = _SCRIPT[np.searchsorted(_FIRST, point, "right") - 1]
    return words, script, buckets.astype(np.int64), ends - size, size


@dataclass
class LanguageModel:
    """Languages, log-probability of each gram bucket (buckets x languages), and which
    languages use each script (scripts x languages)."""
    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def in_share(hashes: Column, share: float) -> Column:
    """True for about ``share`` of all 64-bit hashes, however small the share."""
    return hashes <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))


def learn_languages(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the text and lang of labelled documents.

    ``max_rows`` bounds the sample learnt from: of more rows than that, a share chosen by a
    hash of the text is read, so that about ``max_rows`` remain.  Rows without text or lang
    are left out.  The counts that reach the driver are at most one per bucket and language.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    share = min(1.0, max_rows / max(1, rows.count()))
    sample = rows.where(in_share(F.xxhash64("text"), share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for part in spans.slices(batch.column("text")):
                words, script, buckets, _, size = _words(part)
                own = np.array(names[part.first:part.last], dtype=object)
                text = spans.owner(words.bounds)
                for name in set(own):
                    mine = (own == name)[text]
                    found = np.concatenate([
                        np.bincount(buckets[np.repeat(mine, size)], minlength=GRAM_BUCKETS),
                        np.bincount(script[mine], minlength=len(SCRIPTS))])
                    seen[name] = seen.get(name, 0) + found
        for name, found in seen.items():
            slot = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slot), pa.string()), pa.array(slot), pa.array(found[slot])],
                ["lang", "slot", "n"])

    counts = (sample.mapInArrow(count, "lang string, slot bigint, n bigint")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((GRAM_BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["slot"], counts["lang"].map({x: k for k, x in enumerate(languages)}).astype(int)] = counts["n"]
    grams = table[:GRAM_BUCKETS] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32),
                         table[GRAM_BUCKETS:] > 1e-3 * np.maximum(1, table[GRAM_BUCKETS:].sum(0)))


def _best_path(scores: np.ndarray, starts: np.ndarray, ends: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of some texts, all texts advancing one word at a time."""
    order = np.argsort(starts - ends, kind="stable")  # longest first
    starts, length = starts[order], (ends - starts)[order]
    stay = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int64)
    value = scores[starts].copy()
    live = np.searchsorted(-length, -np.arange(length[0] + 1), "left")  # texts longer than t
    best[starts] = value.argmax(1)
    for t in range(1, length[0]):
        n = live[t]
        at = starts[:n] + t
        switched = value[:n].max(1, keepdims=True) - penalty
        stay[at] = value[:n] >= switched
        value[:n] = np.maximum(value[:n], switched) + scores[at]
        best[at] = value[:n].argmax(1)
    labels = np.zeros(len(scores), np.int64)
    now = best[starts + length - 1]
    for t in range(length[0] - 1, -1, -1):
        n = live[t]
        at = starts[:n] + t
        labels[at] = now[:n]
        if t:
            now[:n] = np.where(stay[at, now[:n]], now[:n], best[at - 1])
    return labels


def label_words(texts: spans.Texts, model: LanguageModel, penalty: float) -> tuple[spans.Words, np.ndarray]:
    """The words of a slice and the language number of each."""
    words, script, buckets, first, _ = _words(texts)
    n_languages, n_words = len(model.languages), len(words.starts)
    if not n_words:
        return words, np.zeros(0, np.int64)
    scores = np.stack([np.add.reduceat(model.grams[:, k][buckets], first) for k in range(n_languages)], 1)
    scores = scores.astype(np.float64) - scores.max(1, keepdims=True)
    narrowed = ~model.scripts[script]
    narrowed[narrowed.all(1)] = False  # a script no language was seen in tells nothing
    scores[narrowed] -= 2 * penalty
    filled = np.flatnonzero(np.diff(words.bounds))
    text = np.repeat(np.arange(len(filled)), np.diff(words.bounds)[filled])
    top = np.add.reduceat(scores, words.bounds[filled]).argmax(1)
    labels = top[text]
    # One language throughout is best unless some stretch of words gains more than half a
    # penalty in another; only texts with such a stretch need the full search.
    gain = np.cumsum(scores - scores[np.arange(n_words), labels][:, None], axis=0)
    before = np.concatenate([np.zeros((1, n_languages)), gain[:-1]])
    apart = text[:, None] * (np.ptp(gain) + 1.0)
    lowest = np.minimum.accumulate(before - apart, axis=0) + apart
    mixed = np.unique(text[((gain - lowest) > penalty / 2).any(1)])
    if len(mixed):
        starts, ends = words.bounds[filled[mixed]], words.bounds[filled[mixed] + 1]
        inside = spans.marked(n_words, starts, ends)
        labels[inside] = _best_path(scores, starts, ends, penalty)[inside]
    return words, labels


def identify_languages(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add lang_pred, score and lang_spans to documents, from their text alone.

    lang_spans lists the stretches of one language as (lang, first word, n_words).  lang_pred
    is the language of most letters and score its share of them.  A text that is null or has
    no letter gets "und", score 0 and no spans, and so does every text if the model knows no
    language.  Existing columns of those names are replaced; all others are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "score", "lang_spans")
    span = pa.struct([("lang", pa.string()), ("first", pa.int64()), ("n_words", pa.int64())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in spans.slices(batch.column("text").cast(pa.string())):
                own = batch.slice(part.first, part.last - part.first)
                n_texts = len(own)
                pred = np.full(n_texts, len(model.languages))
                score = np.zeros(n_texts)
                found = pa.array([[]] * n_texts, pa.list_(span))
                if model.languages:
                    words, labels = label_words(part, model, penalty)
                    text = spans.owner(words.bounds)
                    letters = np.zeros((n_texts, len(model.languages)))
                    np.add.at(letters, (text, labels), words.ends - words.starts)
                    ascii_letter = _LETTER[spans.LOWER[part.data]] & (part.data < 0x80)
                    any_letter = np.diff(np.concatenate([[0], np.cumsum(ascii_letter)])[part.bounds]) > 0
                    for k in np.flatnonzero(~any_letter & (letters.sum(1) > 0)):
                        any_letter[k] = any(map(str.isalpha, own.column("text")[int(k)].as_py()))
                    pred = np.where(any_letter, letters.argmax(1), pred)
                    score = np.where(any_letter, letters.max(1) / np.maximum(1, letters.sum(1)), 0.0)
                    new = np.flatnonzero(np.concatenate([np.ones(min(1, len(text)), bool),
                                                         (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])]))
                    count = np.diff(np.append(new, len(text)))
                    new, count = new[any_letter[text[new]]], count[any_letter[text[new]]]
                    found = spans.list_column(
                        pa.StructArray.from_arrays(
                            [pa.array(names[labels[new]], pa.string()), pa.array(new - words.bounds[text[new]]),
                             pa.array(count)], ["lang", "first", "n_words"]),
                        np.bincount(text[new], minlength=n_texts))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(names[pred], pa.string()), pa.array(score), found],
                    [*own.schema.names, "lang_pred", "score", "lang_spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(identify, f"{fields}, lang_pred string, score double, "
                                     "lang_spans array<struct<lang: string, first: bigint, n_words: bigint>>")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that the reported model never learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model learnt on three quarters of
    them; held_out marks the others, on which accuracy can be measured."""
    documents = load(spark, data_dir, "documents")
    model = learn_languages(documents.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return (identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                    "lang_pred", "score", "lang_spans"))
