"""Format conversations as training transcripts using only native Spark expressions.

A transcript is a sequence of blocks. Consecutive turns with the same role form one block::

    ### user:
    first text<more>
    second text</turn>
    ### assistant:
    the answer</turn>

If a text or role contains a control string, its first character is escaped as an entity such as
``&lt;``. This prevents turn injection and lets ``parse_transcripts`` recover every turn exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import checkpoint_and_release
from rollbook.llm.words import text_or_empty
from rollbook.operators.relational import add_row_numbers

BLOCK_START = "### "
ROLE_END = ":\n"
TURN_SEPARATOR = "<more>\n"
BLOCK_END = "</turn>\n"
TURNS_PER_PART = 1024

# (entity, unescaped character, regex matching the occurrences that must be escaped)
_ESCAPES = (
    ("&amp;", "&", "&(?=(?:amp|lt|num|nl);)"),
    ("&lt;", "<", "<(?=/turn>|more>)"),
    ("&num;", "#", "#(?=##)"),
)
_ROLE_NEWLINE_ESCAPE = "&nl;"
_PART_KEY = ["conv_id", "part", "n_parts"]
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts.

    Returns ``conv_id``, ``part``, ``transcript`` and ``loss_spans``, which holds the zero-based
    ``start`` and the ``length``, in code points, of each ``trained_role`` text. To bound row size,
    conversations longer than ``part_turns`` turns are split into ``n_parts`` rows, numbered from 0.

    Turns are ordered by turn number (nulls last), with ties broken by role and text. Duplicate rows
    are kept as separate turns. A null role or text is treated as empty. Rows with a null
    ``conv_id`` are dropped.
    """
    valid_df = turns_df.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    parts_df = (
        _assign_parts(valid_df, part_turns)
        .groupBy(*_PART_KEY)
        .agg(sorted_turns.alias("turns"))
    )
    segments = F.flatten(
        F.transform(_group_turns_by_role(F.col("turns")), _block_segments)
    )
    rendered_segments = F.transform(
        "pieces", lambda s: F.concat(s["lead"], s["text"], s["tail"])
    )
    return parts_df.select(*_PART_KEY, segments.alias("pieces")).select(
        *_PART_KEY,
        F.array_join(rendered_segments, "").alias("transcript"),
        _loss_spans(F.col("pieces"), trained_role).alias("loss_spans"),
    )


def parse_transcripts(transcripts_df: DataFrame) -> DataFrame:
    """Add the parsed ``turns`` (role and text) and ``loss_texts`` (the text of each loss span)."""

    def parse_block(block: Column) -> Column:
        header = F.substring_index(block, ROLE_END, 1)
        escaped_role = F.substr(header, F.lit(len(BLOCK_START) + 1))
        role = _unescape(
            F.replace(escaped_role, F.lit(_ROLE_NEWLINE_ESCAPE), F.lit("\n"))
        )
        body = F.substr(block, F.length(header) + len(ROLE_END) + 1)
        return F.transform(
            F.split(body, re.escape(TURN_SEPARATOR)),
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    def extract_span_text(span: Column) -> Column:
        return _unescape(F.substr("transcript", span["start"] + 1, span["length"]))

    blocks = F.array_remove(F.split("transcript", re.escape(BLOCK_END)), "")
    return transcripts_df.withColumns(
        {
            "turns": F.flatten(F.transform(blocks, parse_block)),
            "loss_texts": F.transform("loss_spans", extract_span_text),
        }
    )


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, computing row numbers only for long conversations."""
    long_convs_df = checkpoint_and_release(
        turns_df.groupBy("conv_id").count().where(F.col("count") > part_turns)
    )
    single_part_df = turns_df.selectExpr("*", "0L AS part", "1L AS n_parts")
    if long_convs_df.isEmpty():
        return single_part_df
    numbered_df = add_row_numbers(
        turns_df.join(long_convs_df, "conv_id", "left_semi"), ["conv_id"], _TURN_ORDER
    )
    multi_part_df = numbered_df.selectExpr(
        *turns_df.columns,
        f"(position - 1) DIV {part_turns:d} AS part",
        f"(group_size - 1) DIV {part_turns:d} + 1 AS n_parts",
    )
    return single_part_df.join(long_convs_df, "conv_id", "left_anti").unionByName(
        multi_part_df
    )


def _group_turns_by_role(turns: Column) -> Column:
    """Group sorted turns into one (role, escaped texts) block per run of the same role."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        text = _escape(turn["text"])

        def make_block(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        previous_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        merged = F.array_append(
            previous_blocks, make_block(F.array_append(last_block["texts"], text))
        )
        appended = F.array_append(blocks, make_block(F.array(text)))
        return F.when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        add_turn,
    )


def _block_segments(block: Column) -> Column:
    """Return one segment per text in the block, with its leading and trailing markup."""
    escaped_role = F.replace(
        _escape(block["role"]), F.lit("\n"), F.lit(_ROLE_NEWLINE_ESCAPE)
    )
    header = F.concat(F.lit(BLOCK_START), escaped_role, F.lit(ROLE_END))
    return F.transform(
        block["texts"],
        lambda text, index: F.struct(
            block["role"].alias("role"),
            F.when(index == 0, header).otherwise(TURN_SEPARATOR).alias("lead"),
            text.alias("text"),
            F.when(index == F.size(block["texts"]) - 1, BLOCK_END)
            .otherwise("")
            .alias("tail"),
        ),
    )


def _loss_spans(segments: Column, trained_role: str) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["end"] + F.length(segment["lead"])
        length = F.length(segment["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(
            segment["role"] == trained_role, F.array_append(acc["spans"], span)
        )
        end = start + length + F.length(segment["tail"])
        return F.struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,length:int>>")
    initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial_value, add_segment, lambda acc: acc["spans"])


def _escape(text: Column) -> Column:
    for entity, _, pattern in _ESCAPES:
        text = F.regexp_replace(text, pattern, entity)
    return text


def _unescape(text: Column) -> Column:
    for entity, character, _ in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
