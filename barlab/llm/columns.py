"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null gives an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def text_key(text: Column | str = "text") -> Column:
    """Hash the text into a join key that matches results to the right row when ids are duplicated."""
    return xxhash64(empty_if_null(text)).alias("text_key")


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build a null-safe condition joining documents to results on ``doc_id`` and ``text_key``."""
    same_text = text_key(docs["text"]) == results["text_key"]
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & same_text


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
