"""Rows that earlier versions of the operators got wrong: shared ids, tiny samples, few vectors
and texts that hold a tokenizer's own tokens.  All rows are made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import contamination, language, neighbours, packing, spans


def test_documents_that_share_an_id_keep_their_own_hits(spark):
    passage = " ".join(f"word{k}" for k in range(13))
    docs = spark.createDataFrame([(None, "clean"), (None, passage), (5, f"x {passage}"), (5, "clean too"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in contamination.benchmark_overlap(docs, items).collect()]
    assert sorted(got, key=repr) == sorted([(None, 1, 0, False), (None, 13, 13, True), (5, 14, 13, True),
                                            (5, 2, 0, False), (5, 0, 0, False)], key=repr)


def test_shares_below_one_in_a_million_choose_rows(spark):
    hashes = F.xxhash64("id")
    assert 5 < spark.range(50_000_000).where(language.in_share(hashes, 4e-7)).count() < 45
    assert spark.range(1000).where(language.in_share(hashes, 1.0)).count() == 1000


def test_a_corpus_without_labels_passes_the_language_stage(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.label_languages(spark, docs, "").count() == 2


def test_small_tables_are_searched_whole(spark):
    x = np.random.default_rng(4).normal(size=(15, 8)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate([*x, x[0]])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table, 20).collect()
    assert len(got) == 16 * 15
    first = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 3]
    scores = np.vstack([x, x[:1]]).astype(np.float64) @ x[3].astype(np.float64)
    assert first == sorted((k for k in range(16) if k != 3), key=lambda k: (-scores[k], k))


@pytest.mark.parametrize("text", ["x<|endoftext|>y", "<|startoftext|>", "a <|endoftext|><|endoftext|> B."])
def test_added_tokens_inside_texts_stay_whole(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["plain words", text, ""]
    ids, bounds = packing.PieceTokenizer(path)(next(spans.slices(pa.array(texts))))
    encode = Tokenizer.from_file(path).encode
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encode(t, add_special_tokens=False).ids for t in texts]
