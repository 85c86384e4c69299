"""Removing byte strings that occur more than once in a collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.recurrence import as_bytes, covered, keyed, repeated_spans
from tessera.sources.tables import load

WINDOW_BYTES = 200
ANCHOR_BYTES = 32
CORE_BYTES = 176


def without_repeated_substrings(documents: DataFrame, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Drop every byte that lies in a string of ``window_bytes`` bytes found elsewhere.

    Texts are taken as UTF-8.  Strings are judged on the input, so all copies go, and no
    match runs from one document into the next.  Returns one row per document: doc_id,
    n_bytes, n_removed, n_spans (unbroken stretches removed) and kept, the bytes that
    stay.  A cut may fall inside a character, so ``kept`` is binary.

    A null text is empty.  Repeated rows are copies of each other like any others.  Only
    doc_id and text are read; an empty table gives no rows.
    """
    texts = keyed(documents)
    lengths = [n for n in (ANCHOR_BYTES, CORE_BYTES) if n < window_bytes] or [window_bytes]
    found = repeated_spans(texts, as_bytes, window_bytes, lengths)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.slices(batch.column("text")):
                n_texts = part.last - part.first
                gone = covered(as_bytes(part), batch.column("spans").slice(part.first, n_texts), window_bytes)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edge = part.bounds[(part.bounds > 0) & (part.bounds < len(gone))]
                begins[edge] = gone[edge]
                in_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[part.bounds])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, n_texts), pa.array(np.diff(part.bounds)),
                     pa.array(in_text(gone)), pa.array(in_text(begins)),
                     spans.string_column(part.data, ~gone, part.bounds, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (texts.join(found, "key", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def repeated_substrings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document inside and outside repeated strings, with a digest of
    what stays."""
    return (without_repeated_substrings(load(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
