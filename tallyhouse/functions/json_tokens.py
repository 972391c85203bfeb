"""JSON tokenizer for input that exceeds the JVM parser's nesting depth or key length limits."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTAINER_TYPES = ("object", "array")

# JSON tokens as defined by RFC 8259.
_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+ (?:
        (?P<string> " (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+ " )
      | (?P<number> -? (?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][-+]?[0-9]++)? )
      | (?P<boolean> true|false ) | (?P<null> null ) | (?P<object> \{ ) | (?P<array> \[ )
      | (?P<close> [\]}] ) | (?P<comma> , ) | (?P<colon> : ) | (?P<end> \Z ) | (?P<error> . ) )""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_TYPES = (*CONTAINER_TYPES, "string", "number", "boolean", "null")

Token = tuple[str, str, int]


def tokenize(text: str) -> Iterator[Token]:
    """Yield ``(kind, lexeme, depth)`` for each key, value and closing bracket.

    A value's kind is its JSON type; the other kinds are ``key`` and ``close``. Matching brackets
    have the same depth. Raises ``ValueError`` unless the text is exactly one JSON value.
    """
    bracket_stack: list[str] = []
    expected, may_close = "value", False
    for match in _TOKEN_PATTERN.finditer(text):
        kind = match.lastgroup
        lexeme = match[kind]
        if kind == "close" and may_close and bracket_stack[-1:] == [lexeme]:
            bracket_stack.pop()
            yield kind, lexeme, len(bracket_stack)
            expected = "comma" if bracket_stack else "end"
        elif expected == "value" and kind in _VALUE_TYPES:
            yield kind, lexeme, len(bracket_stack)
            if kind in CONTAINER_TYPES:
                bracket_stack.append("}" if kind == "object" else "]")
            expected = {"object": "key", "array": "value"}.get(
                kind, "comma" if bracket_stack else "end"
            )
        elif expected == "key" and kind == "string":
            yield "key", lexeme, len(bracket_stack)
            expected = "colon"
        elif kind != expected:
            raise ValueError(f"expected {expected} at position {match.start(kind)}")
        elif kind == "end":
            return
        else:
            expected = (
                "key" if kind == "comma" and bracket_stack[-1] == "}" else "value"
            )
        may_close = expected == "comma" or kind in CONTAINER_TYPES


def decode_string_token(lexeme: str) -> str:
    """Decode a string or key token, replacing unpaired surrogates with question marks."""
    if "\\" not in lexeme:
        return lexeme[1:-1]
    return json.loads(lexeme).encode(errors="replace").decode()
