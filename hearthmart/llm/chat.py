"""Format logged conversations as training text, keeping only the longest version of each.

Chat services often log the full history after every exchange, so a log contains many snapshots of the same
conversation. A rolling hash over the turns identifies every prefix of every conversation. A conversation whose hash
matches a proper prefix is an earlier snapshot, and an anti-join removes it before any text is shuffled.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.cumulative import with_running_aggregates
from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.ranking import apply_group_stats
from hearthmart.operators.skew import join_groups
from hearthmart.runtime.workspace import stage

# Turns and prefixes are identified by two independent 64-bit hashes.
_TURN_COLUMNS = ("conv_id", "turn", "hash_a", "hash_b")
_PREFIX_COLUMNS = ["prefix_a", "prefix_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as ``start``, its role, a newline, its text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape each marker in ``text``, including overlapping ones, by inserting a space to prevent turn injection."""
        for marker in (self.start, self.end):
            text = F.regexp_replace(
                text, f"{re.escape(marker[:1])}(?={re.escape(marker[1:])})", "$0 "
            )
        return text


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), *, part_turns: int = 1000
) -> DataFrame:
    """Render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), dropping prefixes of longer ones.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the ranges of the text
    (in code points, end exclusive) written by the trained role, including the end marker. A conversation with more
    than ``part_turns`` turns is split across multiple rows, numbered by the zero-based ``part``.

    Conversations are compared by the roles and texts of their turns; turn numbers only set the order (nulls first).
    Of ``n_copies`` duplicate conversations, the one with the smallest id is kept. Duplicate rows count once, and
    different turns with the same number are ordered by hash. A null role becomes ``unknown``, null text is treated
    as empty, and rows with a null id form one conversation. Other columns are ignored, and empty input returns an
    empty result.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1")
    hashed_turns = turns.selectExpr(
        "conv_id", "turn", "nvl(role, 'unknown') AS role", "nvl(text, '') AS text"
    ).selectExpr(
        "*", "xxhash64(1, role, text) AS hash_a", "xxhash64(2, role, text) AS hash_b"
    )
    ranked_turns = apply_group_stats(
        stage(hashed_turns.select(*_TURN_COLUMNS).distinct()).rows,
        ["conv_id"],
        lambda df, groups: groups.with_size(
            groups.with_rank(df, _TURN_COLUMNS[1:], "position"), "length"
        ),
    )
    turns_with_part = stage(
        ranked_turns.withColumn("part", F.expr(f"int((position - 1) div {part_turns})"))
    ).rows
    parts = _find_maximal_conversations(turns_with_part).selectExpr(
        "conv_id", "n_copies", "explode(sequence(0, last_part)) AS part"
    )
    retained_turns = stage(
        join_groups(
            turns_with_part.drop("length"), parts.hint("merge"), ["conv_id", "part"]
        )
    )
    rendered_turns = join_groups(
        hashed_turns, retained_turns.lookup, _TURN_COLUMNS
    ).withColumns(
        {
            "head": F.concat(
                F.lit(template.start),
                template.defuse(F.translate("role", "\n", " ")),
                F.lit("\n"),
            ),
            "body": F.concat(template.defuse(F.col("text")), F.lit(template.end)),
            "trained": F.col("role") == template.trained_role,
        }
    )
    grouped_turns = aggregate(
        rendered_turns,
        ["conv_id", "part", "n_copies"],
        turns="sort_array(collect_set(struct(position, head, body, trained)))",
    )
    spans_sql = """aggregate(
        turns,
        struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
        (so_far, t) -> struct(
            so_far.at + length(t.head) + length(t.body) + 1 AS at,
            IF(t.trained, array_append(so_far.spans, struct(
                so_far.at + length(t.head) AS start, so_far.at + length(t.head) + length(t.body) AS end
            )), so_far.spans) AS spans)
    ).spans"""
    return grouped_turns.selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        "n_copies",
        r"array_join(transform(turns, t -> concat(t.head, t.body, '\n')), '') AS text",
        f"{spans_sql} AS trained_spans",
    )


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_copies`` and ``last_part`` for each distinct conversation that is not a proper prefix."""
    prefixes = with_running_aggregates(
        turns,
        ["conv_id"],
        ["position"],
        ranges="part",
        fold="bit_xor",
        prefix_a="xxhash64(position, hash_a)",
        prefix_b="xxhash64(position, hash_b)",
    )
    prefixes = stage(
        prefixes.selectExpr(
            "conv_id", "part", *_PREFIX_COLUMNS, "position = length AS is_whole"
        )
    ).rows
    conversations = aggregate(
        prefixes.filter("is_whole"),
        _PREFIX_COLUMNS,
        conv_id="min(conv_id)",
        n_copies="count(*)",
        last_part="max(part)",
    )
    return conversations.join(
        prefixes.filter("NOT is_whole").select(_PREFIX_COLUMNS).distinct(),
        _PREFIX_COLUMNS,
        "left_anti",
    )
