"""Chat template rendering for training data, with escaping to prevent control token injection.

Each turn is rendered, parsed back and compared with its source. Escaping gets stricter only when
this round trip fails, so ordinary text is never altered.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from fitloom.llm.corpus import text_or_empty
from fitloom.llm.tasks import batch_by_weight, map_rows

TURNS_PER_BLOCK = 1_024


class GrammarError(ValueError):
    """Raised when text is not a valid sequence of turns in the template's grammar."""


class Turn(NamedTuple):
    """A parsed turn, with the offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template with the grammar ``(opening role "\\n" text closing "\\n")*``.

    Roles and text cannot contain control tokens, and roles cannot contain newlines. These are escaped
    by replacing their first character with a numeric character reference, such as ``&#60;`` for ``<``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def render(self, role: str, text: str) -> str:
        """Render one turn with the minimum escaping needed for the role and text to round-trip."""
        for pattern in self._ever_more_conflicts:
            escaped_role = pattern.sub(_to_character_reference, role).replace(
                "\n", "&#10;"
            )
            rendered = f"{self.opening}{escaped_role}\n{pattern.sub(_to_character_reference, text)}{self.closing}\n"
            try:
                if [turn[:2] for turn in self.parse(rendered)] == [(role, text)]:
                    return rendered
            except GrammarError:
                continue
        raise GrammarError(
            "The template's control strings cannot be told from its escapes."
        )

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered string into turns in a single left-to-right pass."""
        turns, position = [], 0
        while position < len(rendered):
            if not rendered.startswith(self.opening, position):
                raise GrammarError(f"A turn should open at {position}.")
            role_start = position + len(self.opening)
            control_match = self._control.search(rendered, role_start)
            if control_match is None or not rendered.startswith(
                f"{self.closing}\n", control_match.start()
            ):
                raise GrammarError(f"The turn at {position} is not closed.")
            end = control_match.start()
            role, newline, text = rendered[role_start:end].partition("\n")
            if not newline:
                raise GrammarError(f"The turn at {position} has no role.")
            turns.append(
                Turn(self.unescape(role), self.unescape(text), end - len(text), end)
            )
            position = end + len(self.closing) + 1
        return turns

    def unescape(self, content: str) -> str:
        return self._escape.sub(lambda match: chr(int(match[1])), content)

    @cached_property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _escapable(self) -> str:
        return "".join(sorted({"&", *(token[0] for token in self._controls)}))

    @cached_property
    def _escape(self) -> re.Pattern:
        code_points = "|".join(str(ord(char)) for char in self._escapable + "\n")
        return re.compile(f"&#({code_points});")

    @cached_property
    def _ever_more_conflicts(self) -> list[re.Pattern]:
        """Patterns for the characters to escape, from least to most strict.

        The levels cover nothing, control tokens, control tokens plus literal escape sequences, and
        finally every character that could start either.
        """
        control = self._control.pattern
        escape = self._escape.pattern
        patterns = (
            r"\A(?!)",
            f"(?={control}).",
            f"(?={control}|{escape}).",
            f"[{re.escape(self._escapable)}]",
        )
        return [re.compile(pattern, re.DOTALL) for pattern in patterns]


def _to_character_reference(conflict: re.Match) -> str:
    return f"&#{ord(conflict[0])};"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    block_turns: int = TURNS_PER_BLOCK,
    part_characters: int = 2**20,
) -> DataFrame:
    """Apply the chat template to a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns ``conv_id``, ``block``, ``part``, the rendered ``text`` and its ``loss_spans``: the code
    point ranges of messages from ``trained_roles``. A typical conversation produces one row. Very long
    ones are partitioned into blocks of ``block_turns`` turn numbers and split at turn boundaries into
    parts of about ``part_characters``. To reassemble one, concatenate its rows ordered by block
    (nulls last) and part.

    Null roles and text are treated as empty strings. Null turn numbers sort last, and ties are broken
    by role, then text. Rows are not deduplicated. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block), block_rows in groupby(rows, itemgetter(0, 1)):
            messages = ((role, text) for *_, role, text in block_rows)
            for part, batch in enumerate(
                batch_by_weight(
                    messages, lambda turn: len(turn[1]) + 1, part_characters
                )
            ):
                rendered = "".join(template.render(*turn) for turn in batch)
                parsed_turns = template.parse(rendered)
                if [turn[:2] for turn in parsed_turns] != batch:
                    raise GrammarError(
                        f"Conversation {conv_id} does not read back as it was written."
                    )
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role in trained_roles
                ]
                yield conv_id, block, part, rendered, loss_spans

    prepared_df = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        floor(col("turn") / block_turns).alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sort_cols = "conv_id", "block", "turn", "role", "text"
    schema = "conv_id long, block long, part int, text string, loss_spans array<struct<start: int, end: int>>"
    return map_rows(
        prepared_df.repartition("conv_id", "block").sortWithinPartitions(*sort_cols),
        render_partition,
        schema,
    )
