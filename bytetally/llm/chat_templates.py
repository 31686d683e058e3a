"""A lossless ChatML template whose output can always be parsed back into the original turns."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote


class Turn(NamedTuple):
    """One message of a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class PerTurnTemplate:
    """A template that calls ``render_turn`` on each turn independently, so no turn can affect another's output."""

    render_turn: Callable[[Turn], str]

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(map(self.render_turn, turns))


Template = Callable[[Sequence[Turn]], str]

_CONTROL_PREFIX = re.compile(r"<(?=\\*\|)")
_ESCAPED_CONTROL_PREFIX = re.compile(r"<\\(?=\\*\|)")
_RENDERED_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Escape control tokens: ``<|`` becomes ``<\|``, and already escaped prefixes get one more backslash."""
    return _CONTROL_PREFIX.sub(r"<\\", text) if "<" in text else text


def unescape(text: str) -> str:
    """Reverse ``escape`` and return the original text."""
    return _ESCAPED_CONTROL_PREFIX.sub("<", text)


def _render_chatml_turn(turn: Turn) -> str:
    """Render a turn as ChatML, percent-encoding the role and escaping the text to prevent delimiter injection."""
    role, text = turn
    return f"<|im_start|>{quote(role)}\n{escape(text)}<|im_end|>\n"


chatml = PerTurnTemplate(_render_chatml_turn)


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of ``chatml`` back into turns."""
    return [
        Turn(unquote(role), unescape(text))
        for role, text in _RENDERED_TURN.findall(formatted)
    ]
