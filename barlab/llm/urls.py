"""Allow or block pages by host and path, without joining them to the rules.

Each URL has one candidate key per rule shape, which is a number of trailing host labels and a path
prefix length. One Bloom filter cascade, built over the keys of the whole corpus, identifies the keys
that match a rule, and a second identifies the blocking rules. Pages are never shuffled, so skewed
hosts are not a problem.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    zip_with,
)

from barlab.llm.batches import lengths_to_offsets
from barlab.llm.cascade import BloomFilter, build_cascade, is_listed
from barlab.llm.columns import empty_if_null, unique_column_name
from barlab.sources.scratch import staging

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its matching ``rule`` and its ``verdict``.

    Rules have a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches URLs on its
    host or a subdomain whose path starts with the rule's path. The longest match wins, with ties going
    to the longer host, and a rule listed with both verdicts blocks. Unmatched pages get ``default``.

    Hosts are ASCII-lowercased but not otherwise normalized. A URL that is null or has no ``://`` has
    an empty host and path. A rule with a null path matches every path, and one with a null host or an
    unknown verdict is ignored. The four columns overwrite any with the same names.
    """
    rules = rules.select(
        _ascii_lower("host").alias("host"),
        empty_if_null("path").alias("path"),
        "verdict",
    )
    well_formed = ~col("host").contains("/") & col("path").rlike(r"^(/|\z)")
    rules = rules.filter(well_formed & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.withColumn("key", concat("host", "path"))
    host, path = (
        regexp_extract(empty_if_null("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})

    with staging(pages.sparkSession, "cascade") as materialize:
        rules = materialize(rules)
        candidates = _candidate_rule_keys(rules)
        rule_cascade = build_cascade(
            rules, pages.select(explode(candidates["key"]).alias("key")), materialize
        )
        block_cascade = build_cascade(
            rules.filter(col("verdict") == BLOCK), rules, materialize
        )
    cascades = [
        [vars(level) for level in cascade] for cascade in (rule_cascade, block_cascade)
    ]
    cascades_bc = pages.sparkSession.sparkContext.broadcast(cascades)

    @arrow_udf("array<boolean>")
    def check_blocked(keys: pa.Array) -> pa.Array:
        """Return whether each key's rule blocks, or null if the key matches no rule."""
        is_rule, is_blocking = (
            is_listed([BloomFilter(**level) for level in levels], keys.flatten())
            for levels in cascades_bc.value
        )
        offsets = lengths_to_offsets(np.asarray(keys.value_lengths()))
        return pa.ListArray.from_arrays(offsets, pa.array(is_blocking, mask=~is_rule))

    def attach_verdict(candidate: Column, is_blocked: Column) -> Column:
        verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
        return when(is_blocked.isNotNull(), candidate.withField("verdict", verdict))

    match_col = unique_column_name(pages, "fit")
    rule_match = col(match_col)
    return (
        pages.withColumn(match_col, check_blocked(candidates["key"]))
        .withColumn(
            match_col, array_max(zip_with(candidates, rule_match, attach_verdict))
        )
        .withColumns(
            {
                "rule": rule_match["key"],
                "verdict": coalesce(rule_match["verdict"], lit(default)),
            }
        )
        .drop(match_col)
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Return a page's candidate rule keys as structs that sort by precedence.

    Only distinct (label count, path length) pairs are collected to the driver, regardless of rule count.
    """
    shape = array(size(split("host", r"\.")), length("path"))
    shapes_json = rules.agg(to_json(sort_array(collect_set(shape)))).first()[0]

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        key = concat(host, left("path", shape[1]))
        lengths = length(key).alias("length"), length(host).alias("host_length")
        return struct(*lengths, key.alias("key"))

    return transform(from_json(lit(shapes_json), "array<array<int>>"), build_candidate)


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
