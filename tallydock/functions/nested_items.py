"""Exact parsing of items and traversal of their nested maps and lists.

Column expressions cannot recurse, and one pass per level would repeatedly parse deeply nested
values. The traversals run on Arrow batches instead and visit each value once. They expect
well-formed items.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.exact_json import (
    NUMBER,
    Members,
    RawJson,
    compact,
    parse_object,
    encode_utf8,
)
from tallydock.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags with a string payload: text (S), numbers (N) and base64-encoded binary (B).
TEXT_TAGS = ("S", "N", "B")

_LEAF_FIELDS = ("leaf_path", "tag", "leaf_value")


def item_leaves(item: Column) -> Column:
    """Flatten the item's maps and lists into an array of `(leaf_path, tag, leaf_value)` structs."""

    def flatten_batch(items: pa.Array) -> pa.Array:
        leaf_type = pa.struct([(name, pa.string()) for name in _LEAF_FIELDS])
        return pa.array(
            [list(_leaves(parsed)) for parsed in _parse_as_maps(items)],
            pa.list_(leaf_type),
        )

    fields = ",".join(f"{name}:string" for name in _LEAF_FIELDS)
    return F.arrow_udf(flatten_batch, f"array<struct<{fields}>>")(item)


def plain_json(item: Column) -> Column:
    """Convert the item to compact JSON, removing type tags at every nesting level."""

    def strip_tags(items: pa.Array) -> pa.Array:
        return pa.array(
            [
                encode_utf8(compact(parsed, _strip_tag))
                for parsed in _parse_as_maps(items)
            ],
            pa.string(),
        )

    return F.arrow_udf(strip_tags, "string")(item)


def exact_attributes(item: str) -> dict | None:
    """Return a dict of attribute names to `{tag: text}`, or None if the item is malformed."""
    attributes = _parse_tagged_members(parse_object(item))
    return attributes and {
        encode_utf8(name): {encode_utf8(tag): _encode_payload(tag, payload)}
        for name, (tag, payload) in attributes.items()
    }


def extract_exact_key(item: str, key: str) -> tuple[bytes | None, str | None]:
    """Return `(value, None)` if the item has a valid `key` attribute, otherwise `(None, reason)`."""
    members = parse_object(item)
    attributes = _parse_tagged_members(members)
    if attributes is None:
        return None, "not_object" if members is None else "untagged"
    if key not in attributes:
        return None, "no_key"
    tag, payload = attributes[key]
    if tag != "S" or type(payload) is not str:
        return None, "key_type"
    return (encode_utf8(payload), None) if payload else (None, "empty_key")


def _parse_as_maps(items: pa.Array) -> Iterator[Members]:
    return (Members([("M", parse_object(item))]) for item in items.to_pylist())


def _tag_and_payload(value: object) -> tuple[str | None, object]:
    return value[0] if type(value) is Members and len(value) == 1 else (None, value)


def _parse_tagged_members(
    members: Members | None,
) -> dict[str, tuple[str, object]] | None:
    attributes = {name: _tag_and_payload(value) for name, value in members or ()}
    return (
        None
        if members is None or any(tag is None for tag, _ in attributes.values())
        else attributes
    )


def _encode_payload(tag: str, payload: object) -> bytes:
    return encode_utf8(
        payload if tag in TEXT_TAGS and type(payload) is str else compact(payload)
    )


def _leaves(item: Members) -> Iterator[tuple]:
    stack = [("", item)]
    while stack:
        path, value = stack.pop()
        tag, payload = _tag_and_payload(value)
        if tag == "M":
            for name, member in (
                dict(payload).items() if type(payload) is Members else ()
            ):
                stack.append(
                    (path + "/" + name.replace("~", "~0").replace("/", "~1"), member)
                )
        elif tag == "L":
            for index, element in enumerate(payload if type(payload) is list else ()):
                stack.append((f"{path}/{index}", element))
        elif tag is not None:
            yield encode_utf8(path), encode_utf8(tag), (
                None if tag == "NULL" else _encode_payload(tag, payload)
            )


def _to_json_number(payload: object) -> object:
    return (
        RawJson(payload)
        if type(payload) is str and NUMBER.fullmatch(payload)
        else payload
    )


def _strip_tag(value: object) -> tuple[object, bool]:
    """Return the untagged value and whether its children are tagged."""
    tag, payload = _tag_and_payload(value)
    if tag == "NULL":
        return RawJson("null"), False
    if tag == "N":
        return _to_json_number(payload), False
    if tag == "NS" and type(payload) is list:
        return [_to_json_number(element) for element in payload], False
    if tag == "M" and type(payload) is Members:
        return Members(dict(payload).items()), True
    return payload, tag == "L" and type(payload) is list
