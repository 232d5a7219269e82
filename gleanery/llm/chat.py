"""Chat formatting that first collapses cumulative snapshots, with built-in functions only.

A service that logs every request logs a conversation once per turn, each time a little longer. Here every turn
extends a rolling 128-bit hash of the turns before it. A conversation whose final hash is a proper prefix's hash
somewhere is such a snapshot, and an anti-join removes it. The maximal conversations that remain are rendered.

The rolling hash is an exclusive or of hashes of place and content, so it can be computed in slices, and a
conversation of any length is never gathered in one task. Texts take no part until the kept turns are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gleanery.llm.text import text_or_empty
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import RunningAggregate, with_running_aggregates, total
from gleanery.operators.staging import checkpoint

_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, its role, a line feed, its text, `end` and a line feed. The defaults give ChatML.

    The model learns from the turns of `trained_role`. A null role becomes `unknown_role`. A conversation is continued
    in a further row with the first turn that starts after each multiple of `part_chars` characters.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"
    part_chars: int = 2**20


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the conversations of `turns` (`conv_id`, `turn`, `role`, `text`) that no other one continues.

    Returns `conv_id`, `part` from 0, `n_turns`, the rendered `text`, `loss_spans` and the number of equal `copies`,
    of which the smallest id is the one returned. `loss_spans` are the `start` and `end`, counted in characters from 0,
    of each trained turn's text and closing marker. A marker inside a role or text gets a space after its first
    character, so that no message can forge a turn.

    Conversations are compared by their roles and texts in turn order, whatever the turn numbers are. Null turn numbers
    come last, ties are ordered by a hash of the content, and repeated rows count once. A null text is an empty one, and
    rows without an id make one conversation. Other columns are ignored, and no rows give no rows.
    """
    role = coalesce("role", lit(template.unknown_role))
    opening = concat(
        lit(template.start), _escape_special_tokens(role, template), lit("\n")
    )
    rendered = turns.select(
        "conv_id",
        "turn",
        when(role == template.trained_role, length(opening)).alias("trained_from"),
        concat(
            opening,
            _escape_special_tokens(text_or_empty(), template),
            lit(f"{template.end}\n"),
        ).alias("text"),
    ).withColumn("digest", sha2("text", 256))
    outlines = rendered.select(
        "conv_id", "turn", "digest", "trained_from", length("text").alias("chars")
    ).distinct()
    placed = _with_prefix_hashes(outlines)

    # Structs compare equal even where a field is null.
    conversation = struct("conv_id")
    turn_key = struct("conv_id", "turn", "digest").alias("turn_key")
    kept = lookup_join(
        placed.withColumn("conversation", conversation),
        _find_maximal_conversations(placed),
        ["conversation"],
        ["place"],
    )
    layout = kept.where("copies > 0").select(
        turn_key, "conv_id", "copies", "offset", "chars", "trained_from"
    )
    texts = lookup_join(
        rendered.select(turn_key, "text"), layout, ["turn_key"], [], "inner"
    )
    return _concat_turns(texts, template)


def _with_prefix_hashes(outlines: DataFrame) -> DataFrame:
    """Add each turn's `place` and character `offset`, and the hash (`high`, `low`) of all turns before it."""
    ordered = outlines.withColumn("unnumbered", col("turn").isNull())
    counts = {"place": total(lit(1)), "offset": total(col("chars"))}
    placed = with_running_aggregates(
        ordered, ["conv_id"], ["unnumbered", "turn", "digest"], **counts
    )

    def rolling(half: str) -> RunningAggregate:
        return RunningAggregate(
            bit_xor,
            lambda a, b: zeroifnull(a).bitwiseXOR(zeroifnull(b)),
            lambda _: _turn_hash(half),
        )

    return checkpoint(
        with_running_aggregates(
            placed,
            ["conv_id"],
            ["place"],
            **{half: rolling(half) for half in _HASH_HALVES},
        )
    )


def _turn_hash(half: str) -> Column:
    return xxhash64(lit(half), "place", "digest")


def _find_maximal_conversations(placed: DataFrame) -> DataFrame:
    """The first `conversation` of each set of equal `copies` that is no proper prefix of another."""
    wholes = placed.groupBy("conv_id").agg(
        *[bit_xor(_turn_hash(half)).alias(half) for half in _HASH_HALVES]
    )
    first = F.min(struct("conv_id")).alias("conversation")
    distinct = wholes.groupBy(*_HASH_HALVES).agg(first, count("*").alias("copies"))
    prefixes = placed.where("place > 0").select(*_HASH_HALVES).distinct()
    return lookup_join(distinct, prefixes, _HASH_HALVES, [], "anti").select(
        "conversation", "copies"
    )


def _concat_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    part = floor(col("offset") / template.part_chars).alias("part")
    gathered = sort_array(
        collect_set(struct("offset", "chars", "trained_from", "text"))
    ).alias("turns")
    parts = turns.groupBy("conv_id", part, "copies").agg(
        gathered, F.min("offset").alias("origin")
    )

    def span(turn: Column) -> Column:
        start = turn["offset"] - col("origin")
        return struct(
            (start + turn["trained_from"]).alias("start"),
            (start + turn["chars"] - 1).alias("end"),
        )

    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        concat_ws("", "turns.text").alias("text"),
        transform(
            F.filter("turns", lambda turn: turn["trained_from"].isNotNull()), span
        ).alias("loss_spans"),
        "copies",
    )


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
    return text
