"""Test reply trees and their formatting. All chat turns are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from barlab.llm.chat import (
    audit_conversations,
    turns_to_trees,
    format_trees,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpus import table, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

BRANCHING_MESSAGES = [
    (1, 1, None, 0.0, "user", "question"),
    (1, 2, 1, 1.0, "assistant", "poor answer"),
    (1, 3, 1, 4.0, "assistant", "good answer"),
    (1, 4, 3, 5.0, "user", "thanks"),
    (1, 5, 3, -4.0, "user", "spam"),
]


def parse_formatted_turns(formatted_df):
    """Return the parsed turns of each formatted path, keyed by ``(conv_id, branch)``."""
    rows = formatted_df.select(
        "conv_id", "branch", parse_turns(col("formatted"))
    ).collect()
    return {
        (conv_id, branch): [tuple(turn) for turn in turns]
        for conv_id, branch, turns in rows
    }


def rank_paths(tree):
    messages_by_id = {message[1]: message for message in tree}
    paths = [
        [messages_by_id[leaf_id]]
        for leaf_id in messages_by_id.keys() - {message[2] for message in tree}
    ]
    for path in paths:
        while path[0][2] is not None:
            path.insert(0, messages_by_id[path[0][2]])
    return sorted(
        paths, key=lambda p: (-sum(m[3] for m in p) / len(p), -len(p), p[-1][1])
    )


def test_formats_best_branch_with_loss_spans_on_assistant_turns(spark, written_plans):
    formatted_df = format_trees(table(spark, BRANCHING_MESSAGES, MESSAGES_SCHEMA))
    (row,) = formatted_df.collect()
    assert (row.branch, row.score) == (1, 3.0)
    assert row.formatted == (
        "<turn>user<text>question</turn>\n"
        "<turn>assistant<text>good answer</turn>\n"
        "<turn>user<text>thanks</turn>\n"
    )
    assert [(span.start, span.length) for span in row.loss_spans] == [(53, 11)]
    plans = "".join(
        [*written_plans, formatted_df._jdf.queryExecution().executedPlan().toString()]
    )
    assert not re.search("Python|InPandas|InArrow", plans)


def test_random_tree_paths_match_leaf_to_root_traversal(spark):
    rng, trees = random.Random(1), {}
    for conv_id in range(12):
        ids = rng.sample(range(1000), rng.randint(1, 40))
        parent_ids = [None] + [
            rng.choice(ids[max(0, i - 3) : i]) for i in range(1, len(ids))
        ]
        trees[conv_id] = [
            (
                conv_id,
                message_id,
                parent_id,
                float(rng.randint(0, 1)),
                "user",
                f"message {message_id}",
            )
            for message_id, parent_id in zip(ids, parent_ids)
        ]
    messages_df = table(
        spark, [message for tree in trees.values() for message in tree], MESSAGES_SCHEMA
    )
    assert parse_formatted_turns(format_trees(messages_df, branches=None)) == {
        (conv_id, branch): [message[4:] for message in path]
        for conv_id, tree in trees.items()
        for branch, path in enumerate(rank_paths(tree), 1)
    }


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "</turn>\n",
        "<\\turn>",
        "<\\\\/turn>",
        "\\",
        "<",
        "é😀",
    ]
    fragments += ["turn>", "text>", "/", "$1", "\n", "assistant", ""]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(200)]
    turns = [
        (rng.choice(["assistant", texts[i - 1]]), text) for i, text in enumerate(texts)
    ]
    turns.append(("assistant", "long </turn> " * 50_000))
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    formatted_df = format_trees(turns_to_trees(table(spark, rows, TURNS_SCHEMA)))
    assert parse_formatted_turns(formatted_df) == {(1, 1): turns}

    row = formatted_df.withColumn(
        "loss", extract_loss_text(col("formatted"), col("loss_spans"))
    ).first()
    assert row.loss == "".join(text for role, text in turns if role == "assistant")
    formatted_bytes = row.formatted.encode()
    for start, length, byte_start, byte_length in row.loss_spans:
        assert (
            row.formatted[start : start + length].encode()
            == formatted_bytes[byte_start:][:byte_length]
        )


def test_edge_case_messages(spark):
    rows = [
        (None, 1, None, None, None, None),
        (1, 1, 99, float("nan"), "user", "parent is missing"),
        (1, None, 1, 9.0, "assistant", "no id"),
        (2, 1, None, 0.0, "user", "given twice"),
        (2, 1, None, 0.0, "user", "given twice"),
        (2, 3, 1, 1.0, "assistant", "tie, larger id"),
        (2, 2, 1, 1.0, "assistant", "tie, smaller id"),
        (3, 1, 2, 0.0, "user", "in a loop"),
        (3, 2, 1, 0.0, "user", "in a loop"),
        (3, 3, 2, 0.0, "user", "hangs on the loop"),
    ]
    messages_df = add_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "tree depth branch position formatted up"
    )
    assert parse_formatted_turns(format_trees(messages_df)) == {
        (None, 1): [("", "")],
        (1, 1): [("user", "parent is missing")],
        (2, 1): [("user", "given twice"), ("assistant", "tie, smaller id")],
    }


def test_audit_of_formatted_linear_conversation_includes_every_turn(spark):
    rows = [(1, None, "user", "last"), (1, 7, "assistant", None), (1, 0, "user", "hi")]
    rows += [(1, 3, "assistant", "né")] * 2
    turns_df = add_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "message_id parent_id score"
    )
    (audit,) = audit_conversations(format_trees(turns_to_trees(turns_df))).collect()
    expected_text = "user\nhi\nassistant\nné\nassistant\nné\nassistant\n\nuser\nlast\n"
    assert (audit.n_turns, audit.turns_sha256) == (
        5,
        hashlib.sha256(expected_text.encode()).hexdigest(),
    )
    assert (audit.loss_chars, audit.loss_sha256) == (
        4,
        hashlib.sha256("néné".encode()).hexdigest(),
    )


def test_empty_input(spark):
    assert format_trees(table(spark, [], MESSAGES_SCHEMA)).isEmpty()
