"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Its result is written as Parquet to the shared
checkpoint folder and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from caretally.llm import jaccard_join, language_id, quality
from caretally.llm.queries import pack_for_training, read_corpus_table
from caretally.session import tuned
from caretally.sources.scratch import materialize


@tuned
def keep_running_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or match no language profile of the corpus.

    Null and empty texts are dropped. Rows are evaluated individually and all columns are preserved.
    """
    return docs.where(
        quality.compute_quality_metrics("text", quality.fit_profiles(docs))["kept"]
    )


@tuned
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by every model fitted on the corpus's labelled languages.

    Texts with no letters are dropped. A null or incorrect ``lang`` is left unchanged and does not
    cause a document to be dropped.
    """
    models = language_id.fit_languages(docs)
    return docs.where(~language_id.predict_language(spark, "text", models)["rejected"])


@tuned
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the smallest id.

    Null ids sort last, duplicate rows are reduced to one, and all texts with no words are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


@tuned
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows into sequences. A null or empty text yields one end token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_running_text),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
