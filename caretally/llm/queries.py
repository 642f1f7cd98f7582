"""Queries that apply each operator to a full table in a data directory, with production settings.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Results that
would be as large as the corpus are reduced to digests, so that runs can be compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm import (
    byte_bpe,
    embedding_dedup,
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    quality,
    token_store,
    toxicity,
    warc,
)
from caretally.llm.parity_sketch import JaccardSimilarity
from caretally.llm.subwords import tokenizer_path
from caretally.session import tuned
from caretally.sources import folders, scratch

END_ID = 2
# The id of <|endoftext|> in the vocabulary with end-of-word markers.
WORD_BPE_END_OF_TEXT = 49407


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(folders.literal(f"{data_dir}/{name}.parquet"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``n_folds`` is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


@tuned
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the same table."""
    documents = read_corpus_table(spark, data_dir, "documents")
    profiles = quality.fit_profiles(documents)
    return quality.evaluate_quality(documents.select("doc_id", "text"), profiles).drop(
        "text"
    )


@tuned
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. One seventh are ``held_out`` from training."""
    return lm_scoring.score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path("word_bpe_49k.json"),
        end_id=WORD_BPE_END_OF_TEXT,
        held_out=_in_fold(2, 7),
    )


@tuned
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    similarity = JaccardSimilarity(shingle_words=4, threshold=Fraction(85, 100))
    return jaccard_join.group_near_duplicates(documents, similarity).drop("digest")


@tuned
def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, to scratch space by default, and list their records."""
    target = target or scratch.new_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), target)
    return warc.read_archives(spark, target).drop("payload")


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    tokenizer = tokenizer_path("word_bpe_49k.json")
    return packing.pack_documents(
        documents, tokenizer, end_id=END_ID, window=4096, with_ids=False
    )


@tuned
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, placing lexically similar ones together."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents"))


@tuned
def stored_token_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a token store, to scratch space by default, and fetch every document by its key."""
    store = token_store.write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        target or scratch.new_folder(spark, "tokens"),
        tokenizer_path("byte_bpe_50k.json"),
        end_id=END_ID,
    )
    return store.fetch_all(spark).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


@tuned
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A fifth are ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", "text", "lang", _in_fold(0, 5).alias("held_out")
    )
    models = language_id.fit_languages(documents.where(~F.col("held_out")))
    return language_id.identify_language(documents, models).drop("text", "lang")


@tuned
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are ``held_out`` for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.select("doc_id", "text", _in_fold(1, 3).alias("held_out"))
    labels = read_corpus_table(spark, data_dir, "labels").where(~_in_fold(1, 3))
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, labels)
    )
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "worst_saving", "worst_offset"
    )


@tuned
def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text; return digests of the token ids and of the decoded bytes."""
    codec = byte_bpe.BytePairCodec.load(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    return codec.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.pack_little_endian("ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decoded("ids"), 256).alias("decoded_sha256"),
    )


@tuned
def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label, using a cosine similarity threshold of 0.93."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.group_similar_vectors(embeddings, 0.93, within="label")
