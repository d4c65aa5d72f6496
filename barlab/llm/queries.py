"""Predefined queries that apply each corpus operator to a full table.

They report counts and checksums of the operator's output, so two runs can be compared row by row
without storing their text, token ids or archives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, floor, length, lit, sha2

from barlab.llm import (
    bpe,
    jaccard,
    neighbours,
    packing,
    quality,
    sharding,
    substrings,
    urls,
    warc,
)
from barlab.llm.columns import empty_if_null, split_words
from barlab.llm.shingles import SimilarityConfig
from barlab.sources.scratch import create_scratch_path
from barlab.sources.tables import get_input_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_CONFIG = packing.PackingConfig(separator=2, capacity=4096)

# URL filtering rules for the pages table, as (host, path, verdict).
URL_RULES = [
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
]

# Storage overhead per document, excluding its text.
_RECORD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(get_input_path(data_dir, table_name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words found in an earlier document, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.remove_repeats(
        docs, substrings.RepeatSearchConfig(min_words=13)
    )
    text_hash = sha2(concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 40 shards along a Hilbert curve, and return the shard assignments."""
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=40
    )
    text_bytes = empty_if_null("text").cast("binary")
    return sharding.write_shards(
        sharded, f"{create_scratch_path(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + _RECORD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_path = bpe.tokenizer_path(TOKENIZER_FILE)
    return bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path).select(
        "doc_id",
        floor(length("token_ids") / bpe.TOKEN_ID_DTYPE.itemsize).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens, and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, bpe.tokenizer_path(TOKENIZER_FILE), PACKING_CONFIG
    ).select(
        *["doc_id", "start", "length", crc32("token_ids").alias("ids_crc32")],
        *["doc_tokens", "sequence_id", "offset"],
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    classified_pages = urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with the base quality rules and per-group outlier detection."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "distance"],
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every twentieth vector as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, count=20)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, and read the records back."""
    path = create_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_similar_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.9)
    ).drop("text_key")
