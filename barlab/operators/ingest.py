"""Parse provider responses into bars and report on failed or unusable responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    max_by,
    posexplode,
    posexplode_outer,
    size,
    to_date,
    window,
)

from barlab import schemas
from barlab.functions import documents
from barlab.functions.numbers import percent
from barlab.functions.parsing import parse_date
from barlab.operators.bars import DELIVERY_ORDER, parse_bars, deduplicate_with_lineage


def drop_failed_payloads(payloads: DataFrame) -> DataFrame:
    """Keep the responses whose body is valid JSON with at least one time series entry."""
    return payloads.filter(size(documents.parse_time_series(col("payload"))) > 0)


def explode_time_series(payloads: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per entry: ``entry_number``, ``date_text`` and ``fields``.

    Failed, empty and malformed responses produce no rows, so there is no need to drop them first.
    """
    entries = posexplode(documents.parse_time_series(col("payload")))
    exploded = payloads.select(
        "*", entries.alias("entry_number", "date_text", "fields")
    )
    return exploded.drop("payload")


def rename_quote_fields(entries: DataFrame) -> DataFrame:
    """Flatten ``fields`` into the five ``*_text`` value columns of the raw bar schema."""
    fields = col("fields")
    text_cols = {
        f"{name}_text": fields[key] for name, key in documents.QUOTE_FIELDS.items()
    }
    return entries.withColumns(text_cols).drop("fields")


def extract_raw_bars(payloads: DataFrame) -> DataFrame:
    """Extract a raw bar from each entry with a valid date, keeping duplicates. Needs no shuffle."""
    entries = explode_time_series(payloads)
    return rename_quote_fields(entries.filter(parse_date(col("date_text")).isNotNull()))


def ingest_with_lineage(
    payloads: DataFrame, skewed_symbols: DataFrame | None = None
) -> DataFrame:
    """Return each typed bar from the latest response containing it, with the fetch ID and time."""
    return deduplicate_with_lineage(
        extract_raw_bars(payloads),
        [*DELIVERY_ORDER, "entry_number"],
        hot=skewed_symbols,
    )


def ingest(payloads: DataFrame) -> DataFrame:
    """Return one typed bar per symbol and date, from the latest response containing it."""
    return ingest_with_lineage(payloads).select(*schemas.BARS.names)


def with_status(payloads: DataFrame) -> DataFrame:
    """Replace each response's ``payload`` with its parsed ``series`` and its ``status``."""
    payload = col("payload")
    return (
        payloads.withColumn("series", documents.parse_time_series(payload))
        .withColumn("status", documents.classify_response(payload, col("series")))
        .drop("payload")
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Report each response's status, date range, and counts of total and unusable entries."""
    response_cols = ["fetch_id", "symbol", "status"]
    exploded_series = posexplode_outer("series").alias("number", "date_text", "fields")
    entries = with_status(payloads).select(*response_cols, exploded_series)
    has_null_value = greatest(*(isnull(name) for name in schemas.BAR_VALUES))
    deduped_entries = (
        parse_bars(rename_quote_fields(entries))
        .groupBy(*response_cols, "date_text", "date")
        .agg(max_by(has_null_value, "number").alias("incomplete"))
    )
    return deduped_entries.groupBy(*response_cols).agg(
        count("date_text").alias("entries"),
        (count("date_text") - count("date")).alias("bad_dates"),
        count_if(col("date").isNotNull() & col("incomplete")).alias("incomplete_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def deduplicate_attempts(payloads: DataFrame) -> DataFrame:
    """Return one row per fetch attempt, with its status. Payloads are dropped before the shuffle."""
    attempts = with_status(payloads).select(
        "fetch_id", "symbol", "fetched_at", "attempt", "status"
    )
    return attempts.dropDuplicates(["fetch_id"])


def build_fetch_run_report(payloads: DataFrame) -> DataFrame:
    """Report delivered, failed and empty symbols and retry outcomes for each run date."""
    is_ok = col("status") == "ok"
    is_retry = col("attempt") > 1
    per_symbol = (
        deduplicate_attempts(payloads)
        .groupBy(to_date("fetched_at").alias("run_date"), "symbol")
        .agg(
            count("*").alias("attempts"),
            count_if(is_retry).alias("retries"),
            count_if(is_retry & is_ok).alias("recovered"),
            bool_or(is_ok).alias("delivered"),
            bool_and(col("status") == "failed").alias("failed"),
        )
    )
    return per_symbol.groupBy("run_date").agg(
        *(F.sum(name).alias(name) for name in ("attempts", "retries", "recovered")),
        count("*").alias("symbols_asked"),
        count_if("delivered").alias("symbols_delivered"),
        count_if("failed").alias("symbols_failed"),
        count_if(~col("delivered") & ~col("failed")).alias("symbols_empty"),
    )


def compute_fetch_health(
    attempts: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count attempts, retries and failures per sliding window over :func:`deduplicate_attempts` output."""
    status = col("status")
    attempt_count = count("*")
    delivered_count = count_if(status == "ok")
    counts = attempts.groupBy(
        window("fetched_at", window_duration, slide_duration)
    ).agg(
        attempt_count.alias("attempts"),
        count_if(col("attempt") > 1).alias("retries"),
        delivered_count.alias("delivered"),
        count_if(status == "failed").alias("failed"),
        count_if(~status.isin("ok", "failed")).alias("unusable"),
        percent(attempt_count - delivered_count, attempt_count).alias("failure_pct"),
    )
    window_bounds = {
        "window_start": col("window.start"),
        "window_end": col("window.end"),
    }
    return counts.withColumns(window_bounds).select(*schemas.FETCH_HEALTH.names)
