"""Held-out accuracy of the trained models, the token coder's round trip, and the pipeline on a small collection."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from kartoteka.llm import automaton, entropy_coding, language, quality


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = language.document_languages(spark, f"{data_root}/sf0.1").where("held_out").join(docs, "doc_id")
    n, right = found.selectExpr("count(*)", "count_if(lang = lang_pred)").first()
    assert n > 2000 and right > 0.97 * n


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = quality.document_quality(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    good, kept, bad, dropped = found.selectExpr("count_if(quality = 1)", "count_if(quality = 1 and predicted = 1)", "count_if(quality = 0)", "count_if(quality = 0 and predicted = 0)").first()
    assert kept > 0.97 * good and dropped > 0.9 * bad


@pytest.mark.parametrize("n", [0, 1, entropy_coding.LANES - 1, entropy_coding.LANES + 1, entropy_coding.LANES * (entropy_coding.CHECKPOINT_STEPS + 2) + 5])
def test_token_blocks_decode_from_every_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = entropy_coding.FrequencyTable.from_counts(np.bincount(ids, minlength=3))
    block = entropy_coding.encode(ids, table)
    for k in range(len(block.places)):
        assert (entropy_coding.decode(block, table, k) == ids[k * entropy_coding.CHECKPOINT_STEPS * entropy_coding.LANES:]).all()


def test_damaged_token_block_is_refused():
    ids = np.arange(5000, dtype=np.uint32) % 50
    table = entropy_coding.FrequencyTable.from_counts(np.bincount(ids))
    block = entropy_coding.encode(ids, table)
    block.states[0] ^= np.uint64(1)
    with pytest.raises(ValueError, match="checksum"):
        entropy_coding.decode(block, table)


def test_automaton_finds_what_the_expressions_find():
    one = automaton.compile_patterns(["ab+c", "[0-9]{3}", "x(yz|q)?w"])
    for text, hit in {b"aabbbc": True, b"abab": False, b"12a345": True, b"12 34": False, b"xw": True, b"xyw": False, b"xyzw": True}.items():
        starts, _ = one.segments_with_match(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert bool(len(starts)) == hit, text


def test_pipeline_keeps_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, tables)
    assert known.columns == docs.columns and known.count() == docs.count()
    once = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert 0.7 * docs.count() < once.count() < docs.count()
    assert corpus_pipeline.run(spark, tables).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
