"""Parsing of the quote provider's JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The provider's JSON keys for the daily series and for the fields of each entry.
SERIES_KEY = "Time Series (Daily)"
QUOTE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

ENTRY_SCHEMA = StructType(
    [StructField(key, StringType()) for key in QUOTE_FIELDS.values()]
)
DOCUMENT_SCHEMA = StructType(
    [
        StructField(SERIES_KEY, MapType(StringType(), ENTRY_SCHEMA)),
        # Corrupt record column: Spark populates it if any part of the document violates the schema.
        StructField("misfit", StringType()),
    ]
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser rejects unquoted numbers of 1,000 characters or more. The first group consumes
# strings, short numbers and other text since the last match, so nothing inside a string can match.
_LONG_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|[-+\d.eE]{1,999}+(?![-+\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)"
)
_ESCAPED_QUOTE_PATTERN = r'(?<!\\)((?:\\\\)*+)\\(?:"|u0022)'


def valid_json_or_null(text: Column) -> Column:
    """Return the text if it is exactly one JSON value, else null. Oversized numbers are quoted.

    ``from_json`` ignores trailing content after the first value. Wrapping the text as the first of
    two array elements forces the parser to consume all of it. The second element is a sentinel:
    the hash of the text, which the text cannot spoof.
    """

    def is_single_json_value(candidate: Column) -> Column:
        sentinel = xxhash64(candidate).cast("string")
        wrapped = concat(lit("["), candidate, lit(',"'), sentinel, lit('"]'))
        return (
            get(from_json(wrapped, ArrayType(StringType()), _STRICT_JSON_OPTIONS), 1)
            == sentinel
        )

    def try_validate(acc: Column, is_retry: Column) -> Column:
        candidate = when(
            is_retry, regexp_replace(text, _LONG_NUMBER_PATTERN, '$1"$2"')
        ).otherwise(text)
        return coalesce(acc, get(F.filter(array(candidate), is_single_json_value), 0))

    return aggregate(lit([False, True]), lit(None).cast("string"), try_validate)


def parse_time_series(payload: Column) -> Column:
    """Parse the series into a map of date string to entry; null if there is no usable series.

    Fields are returned as strings, whether or not they were quoted. Duplicate date keys are
    preserved in document order.
    """

    def parse_document(text: Column) -> Column:
        def extract_series(document: Column) -> Column:
            matches_schema = document["misfit"].isNull()
            return when(matches_schema, document[SERIES_KEY]).otherwise(
                _parse_series_per_entry(text)
            )

        parsed = from_json(
            text,
            DOCUMENT_SCHEMA,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
        )
        return transform(array(parsed), extract_series)[0]

    # Bind the value to a lambda variable so it is not re-evaluated for each reference.
    return transform(array(valid_json_or_null(payload)), parse_document)[0]


def classify_response(payload: Column, series: Column) -> Column:
    """Return ``ok``, or the reason for no bars: failed, malformed, no_series or empty_series."""
    return (
        when(payload.isNull(), "failed")
        .when(size(series) > 0, "ok")
        .when(series.isNotNull(), "empty_series")
        .when(valid_json_or_null(payload).isNotNull(), "no_series")
        .otherwise("malformed")
    )


def _parse_series_per_entry(payload: Column) -> Column:
    """Parse each entry separately: a slower fallback that isolates malformed entries."""
    # Replace escaped quotes so a string containing JSON is not mistaken for an object.
    payload = regexp_replace(
        payload, _ESCAPED_QUOTE_PATTERN, "$1\N{FULLWIDTH QUOTATION MARK}"
    )

    def parse_series_as(data_type: DataType) -> Column:
        return from_json(
            payload, StructType().add(SERIES_KEY, data_type), _STRICT_JSON_OPTIONS
        )[SERIES_KEY]

    raw_entries = parse_series_as(MapType(StringType(), StringType()))
    entries = transform_values(
        raw_entries, lambda _, text: from_json(text, ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return when(parse_series_as(StringType()).startswith("{"), entries)
