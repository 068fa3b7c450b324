"""Render normalized turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    flatten,
    floor,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from boostframe.functions.columns import bind
from boostframe.llm.arrays import cumulative_sums


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first character of each
    delimiter and `reserved` token. This prevents control token injection, and unescaping restores the exact input.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|startoftext|>",
    )

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        token_start_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *token_start_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) turns."""

        def build_turn(parts: Column) -> Column:
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        raw_turns = array_remove(split(formatted, re.escape(self.turn_start)), "")
        delimiter_pattern = f"{re.escape(self.role_end)}|{re.escape(self.turn_end)}"
        return transform(
            transform(raw_turns, lambda raw_turn: split(raw_turn, delimiter_pattern)),
            build_turn,
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_span(code_points: Column, span: Column) -> Column:
            # Include the preceding character so that decoding does not strip a leading byte order mark.
            start = span.start.cast("int") - 1
            length = (span.end - span.start).cast("int") + 1
            encoded = substring(code_points, 4 * start + 1, 4 * length)
            return self.unescape(substr(decode(encoded, "UTF-32"), lit(2)))

        # Use fixed-width UTF-32; UTF-8 would require scanning from the start of the text for each span.
        span_texts = bind(
            encode(formatted, "UTF-32"),
            lambda text: transform(loss_spans, lambda span: extract_span(text, span)),
        )
        return array_join(span_texts, "")


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_positions: int | None = None,
) -> DataFrame:
    """Render the output of `normalize_turns`. Returns conv_id, part, formatted, loss_spans and n_unmapped.

    Records are ordered by position (nulls last), with ties broken by role and text; duplicates are preserved.
    `loss_spans` holds the (start, end) code point offsets, end exclusive, of each text whose role is in `loss_roles`.
    Records with no layout are counted but add no text. Records with a null conv_id form one conversation.

    By default each conversation is one row, with part 0. For conversations too large for one row, `part_positions`
    splits them before the only shuffle into parts of that many positions, which concatenate to the full text.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.turn_start), template.escape(turn.role), lit(template.role_end)
        )
        is_loss_role = turn.role.isin(list(loss_roles))
        return struct(
            header.alias("opening"),
            template.escape(turn.text).alias("body"),
            is_loss_role.alias("learned"),
        )

    def get_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        return when(
            turn.learned,
            struct((end - F.length(turn.body)).alias("start"), end.alias("end")),
        )

    part = (
        floor(col("position") / part_positions)
        if part_positions
        else lit(0).cast("long")
    )
    sorted_records = sort_array(
        collect_list(struct(isnull("position"), "position", "turns"))
    )
    texts = transform(
        "turns", lambda turn: concat(turn.opening, turn.body, lit(template.turn_end))
    )
    end_offsets = cumulative_sums(transform("texts", lambda text: F.length(text)))
    return (
        records.select("conv_id", part.alias("part"), "position", "layout", "turns")
        .repartition("conv_id", *["part"] if part_positions else [])
        .groupBy("conv_id", "part")
        .agg(
            sorted_records.alias("records"),
            count_if(isnull("layout")).alias("n_unmapped"),
        )
        .withColumn("turns", transform(flatten("records.turns"), render_turn))
        .withColumn("texts", texts)
        .select(
            "conv_id",
            "part",
            array_join("texts", "").alias("formatted"),
            array_compact(zip_with("turns", end_offsets, get_loss_span)).alias(
                "loss_spans"
            ),
            "n_unmapped",
        )
    )
