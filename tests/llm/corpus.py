"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two\tthree",
    "one two three",
    "é É 日本語 😀",
    "\0",
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).repartition(3)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a DataFrame of texts with IDs starting at 0, plus any extra ``(doc_id, text)`` rows."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words with a negligible chance of repeated phrases."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [generate_random_text(rng, 1)] * rng.randint(0, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(sets: list[set], threshold_pct: int = 75) -> list[int]:
    """Label each set with the smallest index in its connected component, by Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and labels[i] != labels[j]:
                overlap = len(a & b)
                if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                    low, high = sorted((labels[i], labels[j]))
                    labels = [low if label == high else label for label in labels]
    return labels


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    by_doc_id = {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
    assert len(by_doc_id) == len(rows)
    return by_doc_id
