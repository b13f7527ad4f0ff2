"""Format conversations for training and parse them back, using only built-in Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    expr,
    flatten,
    isnull,
    lit,
    md5,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from skyledger.functions.columns import any_of, evaluate_once, alias_columns, text
from skyledger.operators.ordered import add_group_row_number

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a message as `opening`, the role, `body`, its texts joined by `joiner`, and `closing`.

    These four delimiters and `reserved` are the control strings. One that occurs in a role or text is escaped with a
    backslash after its first character: `</s>` becomes `<\\/s>`. If backslashes are already there, one more is added.
    This prevents turn injection, is fully reversible, and leaves all other text unchanged.
    """

    opening: str = "<|turn|>"
    body: str = "<|text|>"
    joiner: str = "<|more|>"
    closing: str = "<|end|>"
    # Delimiters from common chat formats, which a tokenizer might treat as special tokens.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix_of_other = (
                sum(other.startswith(control) for other in self.controls) > 1
            )
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix_of_other
            ):
                raise ValueError(
                    f"{control!r} is too short, holds a backslash, or could overlap a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.body, self.joiner, self.closing, *self.reserved

    @property
    def _control_start(self) -> str:
        """A regex matching the first character of a control string, allowing backslashes before the remainder."""
        return "|".join(
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self.controls
        )

    def escape(self, value: Column) -> Column:
        return self._replaced(value, f"({self._control_start})", r"$1\\")

    def unescape(self, value: Column) -> Column:
        return self._replaced(value, rf"({self._control_start})\\", "$1")

    def _replaced(self, value: Column, pattern: str, replacement: str) -> Column:
        """Run the regex replacement only on values containing a control string's first character, as few do."""
        may_contain_control = any_of(
            contains(value, lit(first_char))
            for first_char in sorted({control[0] for control in self.controls})
        )
        return when(
            may_contain_control, regexp_replace(value, pattern, replacement)
        ).otherwise(value)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's `role` and `text`, reversing merging and escaping."""

        def parse_message(message: Column) -> Column:
            header, content = (
                substring_index(message, self.body, side) for side in (1, -1)
            )
            role = self.unescape(substring_index(header, self.opening, -1))
            texts = split(content, rf"\Q{self.joiner}\E")
            return transform(
                texts,
                lambda turn_text: struct(
                    *alias_columns(role=role, text=self.unescape(turn_text))
                ),
            )

        messages = array_remove(split(formatted, rf"\Q{self.closing}\E"), "")
        return flatten(transform(messages, parse_message))

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text of each span."""
        return transform(
            spans,
            lambda span: self.unescape(
                substring(formatted, span.start + 1, span.length)
            ),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_role: str = "assistant",
    part_turns: int = 512,
) -> DataFrame:
    """Return one row per conversation and `part`, with the `formatted` text, `n_messages` and `loss_spans`.

    Consecutive turns with the same role are merged into one message. Loss spans (zero-based `start` and `length`, in
    code points) cover exactly the escaped texts of `loss_role`. Conversations are split every `part_turns` turns into
    parts numbered from 0, so no turn is dropped and no row or task has to hold an unbounded conversation.

    Null roles and texts become empty strings, and texts are never truncated. Null turn numbers sort last. Ties are
    broken by role, then by the MD5 of the text, and rows are not deduplicated. Rows with a null id form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    role, content = (
        coalesce(col(name).cast("string"), lit("")) for name in (role_col, text_col)
    )
    prepared_turns = turns.select(
        *alias_columns(id=col(id_col), unnumbered=isnull(turn_col), turn=col(turn_col)),
        *alias_columns(role=role, digest=md5(content), text=template.escape(content)),
    )
    numbered_turns = add_group_row_number(
        prepared_turns, ["id"], ["unnumbered", "turn", "role", "digest"], "place"
    )
    turn = struct("place", template.escape(col("role")).alias("role"), "text")
    parts = numbered_turns.groupBy(
        "id", expr(f"(place - 1) div {part_turns:d}").alias("part")
    ).agg(sort_array(collect_list(turn)).alias("turns"))
    merged = evaluate_once(
        parts,
        "messages",
        aggregate("turns", array().cast(_MESSAGES_TYPE), _append_turn),
    )
    segments = flatten(
        transform(
            "messages", lambda message: _message_segments(message, template, loss_role)
        )
    )
    formatted = array_join(
        transform(
            "pieces",
            lambda segment: concat(segment.before, segment.text, segment.after),
        ),
        "",
    )
    return evaluate_once(merged, "pieces", segments).select(
        col("id").alias(id_col),
        "part",
        *alias_columns(
            formatted=formatted,
            n_messages=size("messages"),
            loss_spans=_loss_spans(col("pieces")),
        ),
    )


def _append_turn(messages: Column, turn: Column) -> Column:
    """Merge a turn into the last message if their roles match; otherwise start a new message."""
    last_message = try_element_at(messages, lit(-1))
    is_same_role = last_message.role == turn.role
    preceding_messages = when(
        is_same_role, F.slice(messages, 1, size(messages) - 1)
    ).otherwise(messages)
    texts = when(is_same_role, array_append(last_message.texts, turn.text)).otherwise(
        array(turn.text)
    )
    return array_append(
        preceding_messages, struct(*alias_columns(role=turn.role, texts=texts))
    )


def _message_segments(
    message: Column, template: ChatTemplate, loss_role: str
) -> Column:
    """Build one segment per message text, with its `before` and `after` delimiters and `learned` loss mask flag."""

    def build_segment(turn_text: Column, index: Column) -> Column:
        prefix = when(
            index == 0, text(template.opening, message.role, template.body)
        ).otherwise("")
        suffix = when(index == size(message.texts) - 1, template.closing).otherwise(
            template.joiner
        )
        is_loss_role = message.role == template.escape(lit(loss_role))
        return struct(
            *alias_columns(
                before=prefix, text=turn_text, after=suffix, learned=is_loss_role
            )
        )

    return transform(message.texts, build_segment)


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.end + F.length(segment.before)
        length = F.length(segment.text)
        extended_spans = array_append(
            acc.spans, struct(*alias_columns(start=start, length=length))
        )
        spans = when(segment.learned, extended_spans).otherwise(acc.spans)
        return struct(
            *alias_columns(end=start + length + F.length(segment.after), spans=spans)
        )

    initial_state = struct(*alias_columns(end=lit(0), spans=array().cast(_SPANS_TYPE)))
    return aggregate(segments, initial_state, accumulate_spans).spans
