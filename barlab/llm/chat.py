"""Format reply trees as conversations with a loss mask, using only DataFrame operations.

A turn is serialised as ``<turn>role<text>text</turn>`` plus a newline. If a role or text contains
one of the three markers, a backslash is inserted after its ``<``, in addition to any already there.
This prevents turn injection, leaves all other text unchanged, and is reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from barlab.llm.columns import evaluate_once, empty_if_null
from barlab.llm.reply_trees import NODE_KEY_COLUMNS, find_top_paths, tree_key
from barlab.scaling.ranking import get_first_per_group

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
_MARKER_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"


def turns_to_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees.

    All rows are kept: null turns sort last, and ties are broken by role and text. Each conversation
    is sorted in a single task, since it will be aggregated into one row anyway.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ["turn", "role", "text"])
    )
    return (
        turns.select(
            "conv_id",
            row_number().over(turn_window).alias("message_id"),
            "role",
            "text",
        )
        .withColumn("parent_id", nullif(col("message_id") - 1, lit(0)))
        .withColumn("score", lit(0.0))
    )


def format_trees(
    messages: DataFrame,
    branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each tree's top ``branches`` root-to-leaf paths (all if None) as conversations.

    The input needs ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``;
    other columns are ignored. The result has ``conv_id``, the path's rank ``branch``, its mean
    ``score``, the ``formatted`` text and ``loss_spans``. The spans give the zero-based offset and
    length of each text from ``loss_roles``, in both code points and UTF-8 bytes.

    A message with a null or missing parent is a root. Messages with a null id or no path to a root
    are dropped. Duplicate ids are resolved by keeping the first row by parent, score, role and text.
    A null ``conv_id`` forms its own tree, a missing score is 0, and a null role or text is empty.
    """
    keyed_messages = messages.select(
        tree_key(), "message_id", "parent_id", "score", "role", "text"
    )
    turns = get_first_per_group(
        keyed_messages, NODE_KEY_COLUMNS, ["parent_id", "score", "role", "text"]
    ).select(
        *NODE_KEY_COLUMNS,
        concat(lit(TURN), escape_markers(empty_if_null("role")), lit(TEXT)).alias(
            "head"
        ),
        escape_markers(empty_if_null("text")).alias("body"),
        col("role").isin(*loss_roles).alias("trained"),
    )
    path_columns = ["tree", "branch", "score"]
    cumulative_window = Window.partitionBy(*path_columns).orderBy("depth")

    span_fields = []
    for prefix, length_fn in {"": F.length, "byte_": octet_length}.items():
        body_end = F.sum(length_fn("head") + length_fn("body") + len(END)).over(
            cumulative_window
        ) - len(END)
        span_fields += [(body_end - length_fn("body")).alias(f"{prefix}start")]
        span_fields += [length_fn("body").cast("long").alias(f"{prefix}length")]
    turn = struct(
        "depth",
        concat("head", "body", lit(END)).alias("written"),
        when(col("trained"), struct(*span_fields)).alias("span"),
    )
    return (
        turns.join(find_top_paths(messages, branches), NODE_KEY_COLUMNS)
        .select(*path_columns, turn.alias("turn"))
        .groupBy(*path_columns)
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            *["tree.conv_id", "branch", "score"],
            concat_ws("", "turns.written").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def escape_markers(text: Column) -> Column:
    """Escape any turn markers in the text."""
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\$1")


def unescape_markers(text: Column) -> Column:
    """Reverse :func:`escape_markers`."""
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        role, text = (
            unescape_markers(substring_index(formatted_turn, TEXT, side))
            for side in (1, -1)
        )
        role = role.substr(lit(len(TURN) + 1), F.length(role))
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, END), ""), parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(formatted_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start, length = (
                span[f"byte_{name}"].cast("int") for name in ("start", "length")
            )
            return unescape_markers(
                substring(formatted_bytes, start + 1, length).cast("string")
            )

        return concat_ws("", transform(spans, extract_span))

    return evaluate_once(formatted.cast("binary"), concat_spans)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and loss text parsed from ``formatted``."""

    def to_plain_text(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    formatted = col("formatted")
    parsed = conversations.withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_loss_text(formatted, col("loss_spans")),
        }
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", transform("turns", to_plain_text)), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
