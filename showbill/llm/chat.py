"""Chat template formatting for training data, with escaping that prevents control token injection.

The grammar is

    conversation = turn*
    turn         = START role "\\n" content END "\\n"

where role and content contain no control token, and role contains no newline. Each turn is rendered, parsed back
and compared with the original. On a mismatch, it is rendered again with stronger escaping. Ordinary text is
therefore left unchanged, and parsing always recovers the original turns.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.llm.corpus import let, string_or_empty

TURNS_PER_PART = 4096

_ESCAPE = "%"


@dataclass(frozen=True)
class Template:
    """A chat template: the turn delimiters, the model's other control tokens, and the roles to train on.

    Conflicting characters are percent-encoded, so `<|im_end|>` in a text becomes `%3C|im_end|>`.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            if (
                not control
                or control[0].isalnum()
                or _ESCAPE in control
                or "\n" in control
            ):
                raise ValueError(
                    f"a control string must begin with a symbol and hold no % or line break: {control!r}"
                )
        if self.start in self.end or self.end in self.start:
            raise ValueError(
                "the marks for the start and the end of a turn must not contain each other"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), role, F.lit("\n"))

    def render(self, turn: Column) -> Column:
        return F.concat(self.header(turn["role"]), turn["text"], F.lit(self.end + "\n"))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (role, text) turns. Malformed segments become null."""

        def parse_segments(segments: Column) -> Column:
            parsed = F.transform(
                F.slice(segments, 2, F.size(segments)), self._parse_turn
            )
            return F.when(segments[0] == "", parsed).otherwise(
                F.array_prepend(parsed, F.lit(None))
            )

        return let(F.split(formatted, _escape_regex(self.start)), parse_segments)

    def _parse_turn(self, segment: Column) -> Column:
        terminator = self.end + "\n"

        def parse_body(body: Column) -> Column:
            is_complete = segment.endswith(terminator) & body.contains("\n")
            is_valid = reduce(
                Column.__and__,
                (~body.contains(control) for control in self.controls),
                is_complete,
            )
            role = F.substring_index(body, "\n", 1)
            text = F.substr(body, F.instr(body, "\n") + 1)
            return F.when(
                is_valid, _turn_struct(self.unescape(role, "\n"), self.unescape(text))
            )

        return let(F.left(segment, F.length(segment) - len(terminator)), parse_body)

    def unescape(self, text: Column, *extra_chars: str) -> Column:
        return _replace(
            text,
            (
                (_percent_encode(char), char)
                for char in (*self._leads, *extra_chars, _ESCAPE)
            ),
        )

    def escape_until_identical(self, role: Column, text: Column) -> Column:
        """Return the turn at the lowest escaping level that round-trips through the parser."""
        original = _turn_struct(role, text)
        escape_levels = [self.controls, [_ESCAPE, *self._leads]]
        candidates = [
            original,
            *(self._escaped(role, text, conflicts) for conflicts in escape_levels),
        ]

        def keep_if_round_trips(candidate: Column) -> Column:
            return F.when(
                self.parse(self.render(candidate)) == F.array(original), candidate
            )

        return F.coalesce(
            *(let(candidate, keep_if_round_trips) for candidate in candidates)
        )

    @staticmethod
    def _escaped(role: Column, text: Column, conflicts: Iterable[str]) -> Column:
        escapes = [
            (conflict, _percent_encode(conflict[0]) + conflict[1:])
            for conflict in conflicts
        ]
        return _turn_struct(
            _replace(role, [*escapes, ("\n", _percent_encode("\n"))]),
            _replace(text, escapes),
        )


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Apply the template to `turns(conv_id, turn, role, text)`, returning conv_id, part, formatted and loss_spans.

    `loss_spans` holds the zero-based start and the length, in UTF-8 bytes of `formatted`, of each text from a
    trained role. A conversation produces one row per `turns_per_part` turn numbers to bound task memory;
    concatenating the parts gives the full conversation. With None, every conversation is a single part 0.

    A null role or text is treated as empty. Every row is a turn, including duplicates; rows are ordered by turn
    (nulls last), role and text. Rows with a null conv_id form one conversation. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. The job fails if the output does not parse back to its turns.
    """
    raw_cols = string_or_empty("role"), string_or_empty("text")
    turn_cols = template.escape_until_identical(*raw_cols).alias("safe"), F.xxhash64(
        *raw_cols
    ).alias("checksum")
    escaped = turns.select(
        "conv_id", _part(turns_per_part).alias("part"), "turn", *turn_cols
    )

    # Shuffle only the escaped turn, and unescape it to break ties on the original role and text.
    safe = F.col("safe")
    order = (
        F.col("turn").asc_nulls_last(),
        template.unescape(safe["role"], "\n"),
        template.unescape(safe["text"]),
    )
    preceding = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(
        F.sum(F.octet_length(template.render(safe))).over(preceding), F.lit(0)
    )
    with_offsets = escaped.repartition("conv_id", "part").withColumn("offset", offset)
    sorted_turns = F.sort_array(F.collect_list(F.struct("offset", "safe", "checksum")))
    grouped = with_offsets.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return grouped.select(
        "conv_id",
        "part",
        _render_verified_text(F.col("turns"), template).alias("formatted"),
        _loss_spans(F.col("turns"), template).alias("loss_spans"),
    )


def split_conversations(
    turns: DataFrame, turns_per_part: int | None = TURNS_PER_PART
) -> DataFrame:
    """Return the conv_id of each conversation that spans multiple parts, without reading the text column.

    Turns with a null turn number form a separate null part, which belongs last.
    """
    parts = turns.select("conv_id", _part(turns_per_part).alias("part"))
    is_partly_null = F.count("part").between(1, F.count("*") - 1)
    is_split = (F.min("part") < F.max("part")) | is_partly_null
    return (
        parts.groupBy("conv_id")
        .agg(is_split.alias("is_split"))
        .where("is_split")
        .select("conv_id")
    )


def parse_conversations(
    conversations: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse formatted conversations, adding their `turns` and the unescaped `loss_text` within their loss spans."""

    def extract_loss_text(data: Column) -> Column:
        def decode_span(span: Column) -> Column:
            return template.unescape(
                F.substring(data, span["start"] + 1, span["length"]).cast("string")
            )

        return F.array_join(F.transform("loss_spans", decode_span), "")

    formatted = F.col("formatted")
    parsed_cols = {
        "turns": template.parse(formatted),
        "loss_text": let(formatted.cast("binary"), extract_loss_text),
    }
    return conversations.withColumns(parsed_cols)


def _part(turns_per_part: int | None) -> Column:
    return (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )


def _render_verified_text(turns: Column, template: Template) -> Column:
    def verify_round_trip(formatted: Column) -> Column:
        checksums = F.transform(
            template.parse(formatted),
            lambda turn: F.xxhash64(turn["role"], turn["text"]),
        )
        error = F.raise_error(
            F.format_string("conversation %s does not survive the template", "conv_id")
        )
        return F.when(checksums == turns["checksum"], formatted).otherwise(error)

    return let(
        F.array_join(F.transform(turns["safe"], template.render), ""), verify_round_trip
    )


def _loss_spans(turns: Column, template: Template) -> Column:
    def has_trained_role(turn: Column) -> Column:
        return template.unescape(turn["safe"]["role"], "\n").isin(
            *template.trained_roles
        )

    def to_span(turn: Column) -> Column:
        start = turn["offset"] + F.octet_length(template.header(turn["safe"]["role"]))
        return F.struct(
            start.cast("int").alias("start"),
            F.octet_length(turn["safe"]["text"]).alias("length"),
        )

    return F.transform(F.filter(turns, has_trained_role), to_span)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _replace(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _percent_encode(char: str) -> str:
    return "".join(f"{_ESCAPE}{byte:02X}" for byte in char.encode())


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(char):x}}}" for char in text)
