"""A chat template that delimits conversation turns and escapes messages to prevent special-token injection."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    The three delimiters and the `reserved` strings (special tokens of other tokenizers) are escaped in roles and texts
    by inserting a backslash after their first character: </s> becomes <\/s>. Sequences that already look escaped get
    an extra backslash, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        tokens = self.control_strings
        if min(map(len, tokens)) < 2 or any(
            sum(other.startswith(token) for other in tokens) > 1 for token in tokens
        ):
            raise ValueError(
                "Control strings need two characters, and none may be the beginning of another."
            )
        first_chars = {token[0] for token in tokens}
        if "\\" in "".join(tokens) or any(
            first_chars & set(token[1:]) for token in tokens
        ):
            raise ValueError(
                "A control string may hold no backslash, nor inside it the first character of any."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener() + r"\\", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of turns with their original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.role_end, 1)
            rest = F.substring_index(turn, self.role_end, -1)
            text = F.substring_index(rest, self.turn_end, 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(rendered, re.escape(self.turn_start)), ""),
            parse_turn,
        )

    def _opener(self) -> str:
        """Build a regex matching a control string's first character when the rest follows zero or more backslashes."""
        alternatives = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.control_strings
        )
        first_chars = re.escape(
            "".join(sorted({token[0] for token in self.control_strings}))
        )
        return f"(?=[{first_chars}])({'|'.join(alternatives)})"
