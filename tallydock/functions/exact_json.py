"""Strict JSON parsing and serialization for rows that Spark's parser would reject or alter.

There are no size limits, and the implementation is iterative, so values can nest to any depth.
Numbers keep their original text.
"""

import json
import re
from collections.abc import Callable

from tallydock.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?")

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_TOKEN = re.compile(rf"({_STRING})|({NUMBER.pattern}|true|false|null)|([^ \t\n\r])")


class RawJson(str):
    """JSON text that is serialized verbatim: a number, true, false or null."""


class Members(list):
    """A JSON object as (key, value) pairs in source order. `dict(...)` keeps the last duplicate."""


def parse_object(text: str) -> Members | None:
    """Parse `text` into its members, or return None if it is not exactly one valid JSON object."""
    stack, key, expected = [[]], None, "value"
    for string, literal, symbol in map(re.Match.groups, _TOKEN.finditer(text)):
        container = stack[-1]
        in_object = type(container) is Members
        first_expected = "name" if in_object else "value"
        if expected == "name" and string:
            key, expected = json.loads(string), ":"
        elif expected == "value" and symbol in (None, "{", "["):
            if symbol:
                value, expected = (
                    (Members(), "name") if symbol == "{" else ([], "value")
                )
                stack.append(value)
            else:
                value = json.loads(string) if string else RawJson(literal)
                expected = ","
            container.append((key, value) if in_object else value)
        elif len(stack) == 1:
            return None
        elif symbol == expected:
            expected = first_expected if symbol == "," else "value"
        elif symbol == "]}"[in_object] and (
            expected == "," or (expected == first_expected and not container)
        ):
            stack.pop()
            expected = ","
        else:
            return None
    is_object = len(stack) == 1 and stack[0] and type(stack[0][0]) is Members
    return stack[0][0] if is_object else None


def compact(
    value: object, unwrap: Callable[[object], tuple[object, bool]] | None = None
) -> str:
    """Serialize a parsed value as JSON with no whitespace and minimal escaping.

    `unwrap` returns a replacement value and a flag indicating whether to unwrap its members too.
    """
    parts = []
    stack = [("", value, unwrap is not None)]
    while stack:
        prefix, value, should_unwrap = stack.pop()
        if should_unwrap:
            value, should_unwrap = unwrap(value)
        if type(value) is Members:
            brackets = "{}"
            members = [(_serialize_scalar(key) + ":", member) for key, member in value]
        elif type(value) is list:
            brackets = "[]"
            members = [("", element) for element in value]
        else:
            parts.append(prefix + _serialize_scalar(value))
            continue
        parts.append(prefix + brackets[0])
        stack.append(("", RawJson(brackets[1]), False))
        for index, (key_prefix, member) in reversed(list(enumerate(members))):
            stack.append(
                ("," + key_prefix if index else key_prefix, member, should_unwrap)
            )
    return "".join(parts)


def encode_utf8(text: str) -> bytes:
    """Encode `text` as UTF-8, replacing unpaired surrogates with a question mark as Spark does."""
    return text.encode(errors="replace")


def _serialize_scalar(value: str) -> str:
    return value if type(value) is RawJson else json.encoder.encode_basestring(value)
