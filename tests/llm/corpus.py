"""Helpers for building small test corpora. All words and sources are synthetic."""

import random
import re
from itertools import product

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = [consonant + vowel for consonant, vowel in product("bdklmnrst", "aeiou")]
_VOCABULARY = [*_SYLLABLES, *map("".join, product(_SYLLABLES, repeat=2))]


def generate_words(seed, count, vocab_size=len(_VOCABULARY)):
    """Generate seeded random words. A small ``vocab_size`` makes repeats likely."""
    return random.Random(seed).choices(_VOCABULARY[:vocab_size], k=count)


def text_of(*parts):
    return " ".join(word for part in parts for word in part)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema_ddl):
    """Create a multi-partition DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).repartition(3)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang, source])`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return table(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def add_conflicting_columns(df, column_names):
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("mine")))


def normalize_row_order(rows):
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
