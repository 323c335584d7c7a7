"""Test data and helpers for the corpus tests. All texts in this module are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from casewatch.llm.corpus import SCHEMAS, read_table
from tests.support.datasets import collect_dicts

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo za".split()

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = "row content digest salt slot node class size start words count weight number terms a.b".split()


class Corpus:
    def __init__(self, folder: str):
        self.folder = folder

    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def frame(self, spark, table: str):
        return read_table(spark, self.folder, table)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words of one to three syllables. Short words repeat more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


LONG_TEXT = generate_text(99, 60_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n", "en", "web"),
    (4, "One", "en", ""),
    (5, generate_text(5, 40), "en", "web"),
    (5, generate_text(5, 40), "en", "web"),
    (6, generate_text(5, 40).upper(), "de", "books"),
    (7, generate_text(7, 30), "fr", "books"),
    (7, generate_text(8, 30), "fr", None),
    (None, generate_text(9, 30), "en", "web"),
    (None, generate_text(7, 30), None, "Web"),
    (
        -(2**63),
        "Ärger İΣ e\u0301 ゾルネ \U0001f600 a\u00a0b\x00c <|endoftext|> it's\r\n12  x ",
        "de",
        "\U0001d49c",
    ),
    (2**63 - 1, LONG_TEXT, "en", "ｚ"),
]


def documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame. Each row is a text (its index becomes the id) or a tuple of the leading columns."""
    records = [
        dict(zip(_DOCUMENT_SCHEMA.names, row if isinstance(row, tuple) else (i, row)))
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"map('mine', 1) AS `{name}`" for name in CLASHING_NAMES)
    )


def assert_rows_unchanged(result: list[dict], input_df) -> None:
    """Assert that `result` has exactly the rows of `input_df`, with all input columns unchanged."""
    expected = Counter(repr(row) for row in collect_dicts(input_df))
    assert (
        Counter(repr({name: row[name] for name in input_df.columns}) for row in result)
        == expected
    )


def write_corpus(spark, folder, rows=(), labels=(), pages=()) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    for name, table_rows in (("labels", labels), ("pages", pages)):
        spark.createDataFrame(list(table_rows), SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)
