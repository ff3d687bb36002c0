"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, sample_data_dir

# Inputs that every operator must handle: null, blank, unusual Unicode and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !!",
    "x",
    "Ünï\u00a0cödé 日本語のテキスト 😀😀 e\u0301 \u0301a İ ΣΑΣ \x00\x1c\x85 end ",
    "it's we'll they're I'M ''s 'l",
    "stop <|endoftext|> go<|endoftext|>",
    "ab" * 20_000,
]


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a documents DataFrame, using dict keys or zero-based list indices as ``doc_id``."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, "doc_id long, text string", list(rows))


def benchmark(spark: SparkSession, items: list[tuple]) -> DataFrame:
    return make_df(spark, "item_id long, text string", items)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal names, plus one with a dotted name."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in (*names, "a.b")])


def words(count: int, seed: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(original: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced by new ones."""
    positions = set(random.Random(seed).sample(range(len(original)), num_edits))
    return [
        f"e{seed}x{i}" if i in positions else word for i, word in enumerate(original)
    ]


def sample_rows(table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(sample_data_dir()) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
