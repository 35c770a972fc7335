"""Helpers for building small test corpora. All texts are synthetic, and some are edge cases."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    " One  two\tthree ",
    "nul\0byte no\u00a0break line\u2028separator next\x85line \x1c\x1f",
    "déménagement 引越し 🚚🚚 É é İ",
    "same line\r\nsame line\r\nsame line",
    "it's they'RE <|endoftext|> 12345 ½ \\N 'quoted'",
]


def documents(spark: SparkSession, texts: list, ids=None, sources=None) -> DataFrame:
    """Create a documents DataFrame. By default, IDs start at 0 and the source is ``web``."""
    return spark.createDataFrame(make_document_table(texts, ids, sources))


def make_document_table(texts: list, ids=None, sources=None) -> pa.Table:
    columns = {
        "doc_id": list(ids or range(len(texts))),
        "text": texts,
        "lang": [None] * len(texts),
        "source": sources or ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(columns, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one that needs quoting."""
    names = (
        "_aside_0",
        "_piece",
        "count",
        "row",
        "hash",
        "item",
        "at",
        "a.b c",
        *names,
    )
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in names))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text. Different seeds are unlikely to share any words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
    )


def edited(text: str, num_edits: int, seed: object) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.choice([0, 1, 1])] = rng.choice(
            [[], ["the"], [str(rng.random())]]
        )
    return " ".join(words)
