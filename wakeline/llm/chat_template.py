"""Chat template rendering, reversible escaping and parsing as column expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``<|role|>``, a newline, the text, ``</s>`` and a newline.

    In roles and text, backslashes are doubled and a backslash is inserted after the first
    character of every control string. This is lossless and stops content from opening or closing
    a turn. ``reserved`` lists additional strings that a tokenizer may treat as control tokens.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.role_open, self.role_close, self.turn_end, *self.reserved)

    @property
    def footer(self) -> str:
        return f"{self.turn_end}\n"

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.role_open), self.escape(role), F.lit(f"{self.role_close}\n")
        )

    def escape(self, text: Column) -> Column:
        """``text`` without control strings. Null counts as empty."""
        text = F.replace(
            F.coalesce(text, F.lit("")), F.lit(_ESCAPE), F.lit(2 * _ESCAPE)
        )
        for control in self.controls:
            text = F.replace(
                text, F.lit(control), F.lit(control[0] + _ESCAPE + control[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's ``role`` and original ``text``."""

        def parse_turn(turn: Column) -> Column:
            content = F.substr(turn, F.lit(len(self.role_open) + 1))
            role_and_text = F.split(content, re.escape(f"{self.role_close}\n"), 2)
            role, text = (self.unescape(role_and_text[i]) for i in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.footer)), ""), parse_turn
        )

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of the loss spans, concatenated without a separator."""
        parts = F.transform(
            spans, lambda span: formatted.substr(span.start + 1, span.length)
        )
        return self.unescape(F.array_join(parts, ""))
