"""Split a SQL script into statements. Parsing each statement is left to Spark."""

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

# Follows Spark's lexing of quotes and comments, which may contain semicolons. A word is a single
# token, so the raw string prefix `r` can only match at the start of one.
_TOKEN_PATTERN = re.compile(
    r"""(?P<blank> \s+ | --(?:\\\n|[^\r\n])* )
      | [rR]'[^']*' | [rR]"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
      | (?P<comment> /\* )
      | \w+ | .""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*(?!\+)|\*/")


class Statement(NamedTuple):
    """A SQL statement with its `number` in the script and its starting `line`, both 1-based."""

    number: int
    line: int
    text: str


def split_statements(script: str) -> list[Statement]:
    """Split a script on semicolons outside quotes and comments, dropping empty statements."""
    statements = []
    for is_delimiter, spans in groupby(
        _iter_token_spans(script), lambda span: script[span[0]] == ";"
    ):
        if not is_delimiter:
            spans = list(spans)
            start, stop = spans[0][0], spans[-1][1]
            line = script.count("\n", 0, start) + 1
            statements.append(Statement(len(statements) + 1, line, script[start:stop]))
    return statements


def _iter_token_spans(script: str) -> Iterator[tuple[int, int]]:
    """Yield token spans, skipping whitespace and comments.

    An unterminated comment is yielded as a token so that Spark rejects it.
    """
    position = 0
    while token := _TOKEN_PATTERN.match(script, position):
        if token["comment"] and (position := _find_comment_end(script, token.end())):
            continue
        position = len(script) if token["comment"] else token.end()
        if not token["blank"]:
            yield token.start(), position


def _find_comment_end(script: str, position: int) -> int | None:
    depth = 1
    for delimiter in _COMMENT_DELIMITER.finditer(script, position):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    return None
