"""Small synthetic corpora for tests. All languages, words and offensive terms are fictional."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caretally import llm
from caretally.llm.subwords import tokenizer_path
from tests.comparison import SPARK_TYPES, assert_same_rows

SYLLABLES = {
    "aa": "ka ri to mu se na lo pe di fu".split(),
    "bb": "sch ung ein äch ver zü ber icht".split(),
    "cc": "жи ла но ру ске до мы те".split(),
}

# Edge cases for splitting, counting and encoding text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "One two THREE",
    "a b c a b c a b\n\na b c\n \n \na b c\r\na b c",
    "no\xa0break em   line\x85 \x1c\x00 nul　 \n",
    "It's 'quoted', we'll say: 3.14!!  Two  spaces\n\n\nend ",
    "é J̌ İ ΟΔΟΣ ǅ 漢字 👩‍👩‍👧 <|endoftext|> #*$%&|<>",
    "12345 ... 678",
    "a" * 3001,
    "=" * 257 + " " * 70,
]


def prose(random: Random, words: int, language: str = "aa") -> str:
    """Generate sentences in which one-syllable words are common and longer ones are rare."""
    syllables, sentences = SYLLABLES[language], []
    while words > 0:
        syllable_counts = random.choices(
            [1, 2, 3, 4], [4, 1, 3, 3], k=min(words, random.randint(5, 14))
        )
        sentence = " ".join(
            "".join(random.choices(syllables, k=count)) for count in syllable_counts
        )
        sentences.append(sentence.capitalize() + ".")
        words -= len(syllable_counts)
    return " ".join(sentences)


def split_lowercase_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows with edge-case and long texts, null ids, and duplicate ids and rows."""
    random = Random(7)
    duplicate_text = prose(random, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, prose(random, long_words)),
        (-(2**63), prose(random, 70)),
        (None, prose(random, 80)),
        (None, prose(random, 90)),
        (None, None),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, prose(random, 55)),
        (51, duplicate_text),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple], tasks: int = 2) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, language) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(tasks)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns whose names collide with operators' internal columns."""
    internal_names = (
        "a.b`c",
        "row",
        "shard",
        "digest",
        "weight",
        "draw",
        "ids",
        "key",
        "count",
        "group",
    )
    return df.withColumns(dict.fromkeys([*internal_names, *names], F.lit("extra")))


def write_documents(data_dir: Path, texts: Iterable[str | None]) -> str:
    """Write the texts to documents.parquet with unique ids and return the data directory."""
    texts = pa.array(texts, pa.string())
    ids = np.arange(len(texts))
    languages = pa.repeat("aa", len(texts))
    table = pa.table({"doc_id": ids, "text": texts, "lang": languages})
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_pandas_table(data_dir: str, table: str):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def load_reference_encoder(name: str):
    """Return an encoder that calls the tokenizer directly and appends the end-of-text id (2)."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def crc32_of(ids: Iterable[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def assert_has_sql_columns(result_df: DataFrame, sql_name: str, data_dir: str) -> None:
    """Run the reference SQL on the documents in data_dir and assert that its columns match."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        expected = connection.sql(
            Path(llm.__file__).with_name(f"{sql_name}.sql").read_text()
        )
        actual_df = result_df.select(*expected.columns)
        assert [dtype for _, dtype in actual_df.dtypes] == [
            SPARK_TYPES[str(t)] for t in expected.types
        ]
        assert_same_rows(actual_df.collect(), expected.fetchall())
