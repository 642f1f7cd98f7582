"""Tests for peak and retained memory in Python workers. The texts are synthetic."""

import gc
import tracemalloc
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from caretally.llm import jaccard_join
from caretally.llm.frames import arrow_function, prepare_session
from caretally.llm.parity_sketch import JaccardSimilarity
from caretally.llm.subwords import PieceCache, SubwordTokenizer, tokenizer_path


def test_tokenizer_is_cached_only_during_its_stage(spark):
    tokenizer = SubwordTokenizer.load(
        prepare_session(spark), tokenizer_path("word_bpe_49k.json")
    )
    df = spark.range(16, numPartitions=16).select(
        F.col("id").cast("string").alias("text")
    )

    def count_caches(column):
        return pa.array(
            [sum(type(obj) is PieceCache for obj in gc.get_objects())] * len(column)
        )

    def collect_cache_counts(column):
        return {
            row[0]
            for row in df.select(arrow_function(count_caches, "long")(column)).collect()
        }

    assert collect_cache_counts(tokenizer.packed_ids(F.col("text"), 2)) == {1}
    assert collect_cache_counts("text") == {0}


def test_bucket_postings_peak_memory_is_a_small_multiple_of_batch_size():
    rng = Random(1)
    vocabulary = [f"w{index}" for index in range(5000)]
    texts = [" ".join(rng.choices(vocabulary, k=700)) for _ in range(1000)]
    batch = pa.record_batch({"text": texts, "text_hash": list(range(len(texts)))})
    tracemalloc.start()
    try:
        (postings,) = jaccard_join._bucket_postings(JaccardSimilarity(), 4, [batch])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(postings["text_hash"].flatten().to_pylist()) >= set(range(len(texts)))
    assert peak_bytes < 15 * batch.nbytes
