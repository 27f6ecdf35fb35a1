"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row count counts size score scores spans candidates features label draw fingerprint".split(),
    *"component key rate copies band tilt fences passed n_words path kept hash id".split(),
    "a.b",
    "with space",
)

_SYLLABLES = "an er the in on re ed nd ha at en es nt ea ti st ou ly ing tion".split()
_COMMON_WORDS = "the of and to a in is it".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no\xa0break\u2003space\x1cand\x85more",
    "ÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \U0001f3ad\U0001f3ad 漢字 \x00 \ufeff",
    "a" * 200_000,
    "so " * 70_000,
)


def prose(chance: random.Random, n_words: int = 120) -> str:
    """Generate random text from synthetic words, split into sentences and lines."""
    words = []
    for i in range(n_words):
        synthetic_word = "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        word = (
            chance.choice(_COMMON_WORDS) if chance.random() < 0.35 else synthetic_word
        )
        separator = ".\n" if i % 33 == 32 else ". " if i % 11 == 10 else " "
        words.append((word.title() if i % 11 == 0 else word) + separator)
    return "".join(words).rstrip(". \n") + "."


def junk(chance: random.Random, n_words: int = 120) -> str:
    """Generate low-quality text with all caps, symbol noise, menu separators or repetition."""
    words = prose(chance, n_words).split()
    noisy_variants = (
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word + chance.choice("#$%&*") * 3 for word in words),
        " | ".join(words),
        " ".join(words[:2] * (n_words // 2)),
    )
    return chance.choice(noisy_variants)


def table(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows_with_defaults], SCHEMA
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def build_rows_with_edge_cases(texts) -> list[tuple]:
    """Assign IDs to the texts and append edge cases, a duplicate row and a row with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without an id")]


def land(corpus_dir, **tables: DataFrame) -> str:
    """Write each table to the corpus directory as Parquet and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
