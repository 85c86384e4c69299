"""Removing passages of many words that occur more than once in a collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.recurrence import as_words, covered, keyed, repeated_spans
from tessera.sources.tables import load

WINDOW_WORDS = 35


def without_repeated_passages(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word that lies in a passage of ``window_words`` words found elsewhere.

    Words are what blanks and line breaks separate, taken as they are.  Passages are
    judged on the input, so all copies go.  Returns one row per document: doc_id,
    n_words, n_removed and text, the words that stay joined by one blank.

    A null or empty text has no words.  Repeated rows are copies of each other like any
    others.  Only doc_id and text are read; an empty table gives no rows.

    Passages of a quarter of ``window_words`` are compared first; where one recurs, the words
    around it are compared at twice the length, and so on up to ``window_words``.
    """
    texts = keyed(documents)
    lengths = [max(1, window_words // 4)]
    while 2 * lengths[-1] < window_words:
        lengths.append(2 * lengths[-1])
    found = repeated_spans(texts, as_words, window_words, lengths)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                n_texts = part.last - part.first
                gone = covered(as_words(part), batch.column("spans").slice(part.first, n_texts), window_words)
                words = spans.find_words(part.data, part.bounds, spans.RAW_WORD)
                stay = np.flatnonzero(~gone)
                text = np.searchsorted(words.bounds, stay, "right") - 1
                kept = spans.marked(len(part.data), words.starts[stay], words.ends[stay])
                between = words.ends[stay[:-1][text[1:] == text[:-1]]]
                data = part.data.copy()
                data[between] = 32
                kept[between] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, n_texts), pa.array(np.diff(words.bounds)),
                     pa.array(np.diff(words.bounds) - np.bincount(text, minlength=n_texts)),
                     spans.string_column(data, kept, part.bounds)],
                    ["doc_id", "n_words", "n_removed", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (texts.join(found, "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, text string"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside and outside repeated passages, with a digest of
    what stays."""
    return (without_repeated_passages(load(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
