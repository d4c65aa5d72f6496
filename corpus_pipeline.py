"""A four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from barlab.llm.bpe import tokenizer_path
from barlab.llm.jaccard import drop_near_duplicates
from barlab.llm.packing import pack_documents
from barlab.llm.quality import drop_low_quality
from barlab.llm.queries import PACKING_CONFIG, TOKENIZER_FILE, read_table
from barlab.llm.shingles import SimilarityConfig
from barlab.llm.substrings import RepeatSearchConfig, remove_repeats
from barlab.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text, as well as outliers."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and all with a null ID."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed from the new text. Text that had no words to begin with is unchanged.
    """
    row = struct("*").withField("text", lit(None).cast("string")).alias("row")
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", row), RepeatSearchConfig(min_words=13)
    )
    updated_row = col("row").withField("text", col("text"))
    updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    retained = deduplicated.filter("n_removed = 0 or n_removed < n_words")
    return retained.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each segment's position, token IDs and checksum."""
    segments = pack_documents(docs, tokenizer_path(TOKENIZER_FILE), PACKING_CONFIG)
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
