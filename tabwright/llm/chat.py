"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history on every request stores many growing snapshots of the same
conversation. A rolling hash identifies every prefix of every conversation, and an anti-join keeps
the conversations that are not a proper prefix of another. Only those are rendered.

Turns are processed in parts of bounded size, so no task collects a very long conversation. The
implementation uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.sources.workspace import materialize, staging

# Each prefix is identified by two independent 64-bit hashes.
_HASH_HALVES = ("high", "low")
_TIEBREAK_BITS = 31


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening + role + separator + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    key_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate and render chats as ``key_col``, part, n_turns, n_copies, text and loss_spans.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbering.
    Among duplicates, the one with the smallest key is kept and n_copies is the group size. Each
    conversation produces one row per non-empty range of ``turns_per_part`` turn numbers. Its parts
    are numbered from 0 and concatenate to the full conversation. loss_spans holds the character
    range, within the row's text, of each message from the trained role, including its closing tag.

    Null roles become ``unknown`` and null text is treated as empty. Duplicate rows count once.
    Distinct rows with the same turn number are all kept, ordered by content hash, and split into
    additional parts if there are too many. Rows with a null turn number sort first. Rows with a
    null key belong to no conversation and are dropped.
    """
    messages_df = turns_df.where(column(key_col).isNotNull()).select(
        column(key_col).alias("chat"),
        column(turn_col).alias("turn"),
        coalesce(column(role_col), lit("unknown")).alias("role"),
        coalesce(column(text_col), lit("")).alias("text"),
    )
    messages_df = _assign_runs(messages_df, turns_per_part)
    sorted_messages = sort_array(collect_set("message")).alias("messages")
    parts_df = messages_df.groupBy("chat", "run").agg(sorted_messages)
    parts_df = materialize(
        parts_df.withColumn("digests", transform("messages", _hash_message)),
        "chat-parts",
    )
    return parts_df.join(_deduplicate_conversations(parts_df), ["chat", "run"]).select(
        col("chat").alias(key_col),
        "part",
        size("messages").alias("n_turns"),
        "n_copies",
        _render_messages(template).alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _assign_runs(messages_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each ``message`` a ``run`` key that identifies its part and sorts in turn order.

    A run is a bucket of consecutive turn numbers. A bucket skewed by repeated turn numbers is split
    further by turn number and tiebreak hash.
    """
    turn_bucket = greatest(floor(col("turn") / turns_per_part), lit(0))
    tiebreak_hash = shiftrightunsigned(xxhash64("role", "text"), 64 - _TIEBREAK_BITS)
    messages_df = messages_df.withColumns(
        {"stretch": turn_bucket, "tie": tiebreak_hash}
    )
    n_splits = floor(count_distinct(struct("turn", "tie")) / turns_per_part).alias(
        "n_cuts"
    )
    skewed_df = messages_df.groupBy("chat", "stretch").agg(n_splits).where("n_cuts > 1")
    split_key = expr(
        f"if(n_cuts > 1, struct(turn, shiftright(tie * n_cuts, {_TIEBREAK_BITS}) AS n), NULL)"
    )
    return messages_df.join(
        materialize(skewed_df, "crowded-turns"), ["chat", "stretch"], "left"
    ).select(
        "chat",
        struct("stretch", split_key.alias("cut")).alias("run"),
        struct("turn", "tie", "role", "text").alias("message"),
    )


def _deduplicate_conversations(parts_df: DataFrame) -> DataFrame:
    """Drop duplicate and prefix conversations and return ``chat, run, part, n_copies`` per part."""
    with staging(parts_df.sparkSession, "chat-prefixes") as stage:
        sizes_df = parts_df.select("chat", "run", size("digests").alias("size"))
        offsets_df = sizes_df.select(
            "chat",
            "run",
            count("*").over(_preceding_parts_window()).cast("int").alias("part"),
            coalesce(F.sum("size").over(_preceding_parts_window()), lit(0)).alias(
                "n_before"
            ),
            F.sum("size").over(Window.partitionBy("chat")).alias("length"),
        )
        indexed_parts_df = stage(
            parts_df.select("chat", "run", "digests").join(offsets_df, ["chat", "run"])
        )
        prefixes_df = stage(_prefix_hashes(indexed_parts_df))
        chats_by_hash = prefixes_df.where("is_whole").groupBy(*_HASH_HALVES)
        distinct_df = chats_by_hash.agg(
            F.min("chat").alias("chat"), count("*").alias("n_copies")
        )
        proper_prefixes_df = (
            prefixes_df.where("NOT is_whole").select(*_HASH_HALVES).distinct()
        )
        maximal_df = distinct_df.join(
            proper_prefixes_df, list(_HASH_HALVES), "left_anti"
        )
        deduplicated_df = indexed_parts_df.join(maximal_df, "chat").select(
            "chat", "run", "part", "n_copies"
        )
        return materialize(deduplicated_df, "maximal-chats")


def _prefix_hashes(indexed_parts_df: DataFrame) -> DataFrame:
    """Return one row per turn with the hash of the conversation prefix ending at that turn.

    A prefix hash is the XOR of per-turn hashes of position and content. It can therefore be
    computed cumulatively within each part, starting from the XOR of the preceding parts.
    """
    position = col("n_before") + col("pos") + 1
    turn_hashes_df = indexed_parts_df.select(
        "*", posexplode("digests").alias("pos", "digest")
    ).select(
        "chat",
        "run",
        "pos",
        (position == col("length")).alias("is_whole"),
        *(xxhash64(lit(half), position, "digest").alias(half) for half in _HASH_HALVES),
    )
    part_hashes_df = turn_hashes_df.groupBy("chat", "run").agg(
        *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    preceding_hashes = (
        coalesce(bit_xor(h).over(_preceding_parts_window()), lit(0)).alias(h)
        for h in _HASH_HALVES
    )
    carry_df = part_hashes_df.select(
        "chat", "run", struct(*preceding_hashes).alias("carry")
    )
    running_window = Window.partitionBy("chat", "run").orderBy("pos")
    return turn_hashes_df.join(carry_df, ["chat", "run"]).select(
        "chat",
        "is_whole",
        *(
            bit_xor(h).over(running_window).bitwiseXOR(col("carry")[h]).alias(h)
            for h in _HASH_HALVES
        ),
    )


def _preceding_parts_window():
    return (
        Window.partitionBy("chat")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _hash_message(message: Column) -> Column:
    serialized = concat_ws(
        ":", length(message["role"]), message["role"], message["text"]
    )
    return unhex(sha2(serialized, 256))


def _render_messages(template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        header = concat(lit(template.opening), message["role"], lit(template.separator))
        return concat(header, message["text"], lit(template.closing))

    return array_join(transform("messages", render_message), "")


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = (
            acc["end"]
            + len(template.opening + template.separator)
            + length(message["role"])
        )
        end = start + length(message["text"]) + len(template.closing)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            message["role"] == template.trained_role, extended_spans
        ).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return aggregate("messages", initial_acc, accumulate_spans)["spans"]
