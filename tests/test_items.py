"""Test item decoding against Python's JSON parser. The malformed items are synthetic."""

import json
import random

import pytest

from tallydock.analytics.items import build_change_feed, extract_typed_attributes
from tallydock.operators import items
from tallydock.operators.rows import json_to_rows
from tallydock.schemas import KV_ITEMS
from tallydock.sources.items import read_item_lines
from tests.compare import assert_rows, get_physical_plan

STRINGS = [
    "",
    "k",
    "12",
    "true",
    "[1]",
    '{"S":"x"}',
    '":"',
    "a\\",
    "\\uD83C",
    "店🌿\n",
    "null",
]
ATTRIBUTE_NAMES = ["Id", "Id", "Id", "id", "a.b", 'x"S', "", "🌿"]
TYPE_TAGS = ["S", "S", "S", "N", "B", "BOOL", "NULL", "M", "L", "s", 'x"S']


def random_value(rng, depth=0):
    kind = rng.randrange(4 if depth < 2 else 2)
    if kind < 2:
        return rng.choice([STRINGS, [*STRINGS, 12, -1.5, True, None]][kind])
    values = [random_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    return values if kind == 2 else {rng.choice(TYPE_TAGS): value for value in values}


def random_item(rng):
    def serialize(value):
        return json.dumps(
            value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    def random_attribute():
        value = random_value(rng)
        return {rng.choice(TYPE_TAGS): value} if rng.random() < 0.95 else value

    names = dict.fromkeys(rng.choices(ATTRIBUTE_NAMES, k=rng.randrange(4)))
    text = (
        "{"
        + ",".join(
            f"{serialize(name)}:{serialize(random_attribute())}" for name in names
        )
        + "}"
    )
    if rng.random() < 0.3:
        offset = rng.choice([0, len(text), rng.randrange(len(text))])
        noise = rng.choice(
            ["", " ", "]", "}", ",", ",{}", "'", '"', "\\", "\t", "NaN", "/**/"]
        )
        text = text[:offset] + noise + text[offset + rng.randrange(2) :]
    return text


def parse_json_object(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_item(text):
    value = parse_json_object(text)
    is_tagged = all(isinstance(v, dict) and len(v) == 1 for v in (value or {}).values())
    return value if is_tagged else None


def attribute_to_text(tag, payload):
    if tag in ("S", "N", "B") and isinstance(payload, str):
        return payload
    return (
        None
        if tag == "NULL"
        else json.dumps(payload, ensure_ascii=False, separators=(",", ":"))
    )


def extract_key_or_error(text):
    item = parse_item(text)
    if item is None:
        return None, "not_object" if parse_json_object(text) is None else "untagged"
    if "Id" not in item:
        return None, "no_key"
    key = item["Id"].get("S")
    if not isinstance(key, str):
        return None, "key_type"
    return (key, None) if key else (None, "empty_key")


@pytest.fixture(scope="module")
def texts():
    def is_valid_unicode(text):
        decoded = json.dumps(parse_json_object(text), ensure_ascii=False)
        return not any("\ud800" <= character <= "\udfff" for character in decoded)

    rng = random.Random(1)
    return list(
        enumerate(filter(is_valid_unicode, (random_item(rng) for _ in range(5000))))
    )


def test_only_strict_json_objects_are_valid(frame, texts):
    parsed_df = json_to_rows(frame(texts, "seq int, item string"), "item", [])
    expected = [(seq, parse_json_object(text) is not None) for seq, text in texts]
    assert_rows(parsed_df.select("seq", "is_good"), expected)


def test_attribute_decoding_matches_python_reference(frame, texts):
    decoded_df, malformed_df = items.decode_items(frame(texts, "seq int, item string"))
    assert_rows(
        malformed_df, [(seq, text) for seq, text in texts if parse_item(text) is None]
    )
    expected = [
        (seq, name, tag, attribute_to_text(tag, payload))
        for seq, text in texts
        for name, value in (parse_item(text) or {}).items()
        for tag, payload in value.items()
    ]
    assert_rows(items.explode_attributes(decoded_df, "seq"), expected)


def test_key_validation_matches_python_reference(frame, texts):
    validated_df = items.validate_keys(frame(texts, "seq int, item string"))
    assert_rows(
        validated_df, [(seq, text, *extract_key_or_error(text)) for seq, text in texts]
    )


@pytest.mark.parametrize("earlier", ['{"S":"1"}', "0"])
def test_duplicate_attribute_names_keep_last_value(frame, earlier):
    source_df = frame(
        [("k", '{"a":' + earlier + ',"b":{"S":"2"},"a":{"N":"3"}}')], KV_ITEMS
    )
    attributes_df = items.explode_attributes(items.decode_items(source_df).accepted)
    assert_rows(attributes_df, [("a", "N", "3"), ("b", "S", "2")])


def test_filter_does_not_reparse_json(spark):
    source_df = spark.range(1).selectExpr("string(id) AS item")
    plan = get_physical_plan(items.decode_items(source_df).refused)
    assert plan.count("from_json") == 1


def test_type_tags_are_removed_recursively(frame):
    tagged = """{"n": {"N": "1.50"}, "code": {"N": "007"}, "set": {"NS": ["1e3", " 2"]},
        "m": {"M": {"z": {"L": [{"NULL": true}, {"M": {}}, 1.0]}, "S": {"S": "\\u5e97\\t\\"/"}}},
        "other": {"X": {"S": "kept"}}, "b": {"BOOL": false}, "ss": {"SS": []}}"""
    expected = (
        '{"n":1.50,"code":"007","set":[1e3," 2"],"m":{"z":[null,{},1.0],"S":"店\\t\\"/"},'
        '"other":{"S":"kept"},"b":false,"ss":[]}'
    )
    decoded_df = items.decode_items(
        frame([("k", tagged), ("cut", "{")], KV_ITEMS)
    ).accepted
    assert_rows(items.items_to_json(decoded_df), [("k", expected)])


def test_deeply_nested_items_are_flattened_and_untagged(frame):
    depth = 5000
    item = '{"a":' + '{"L":[' * depth + '{"N":"1"}' + "]}" * depth + "}"
    decoded_df = items.decode_items(frame([("k", item)], KV_ITEMS)).accepted
    assert_rows(items.flatten_items(decoded_df), [("k", "/a" + "/0" * depth, "N", "1")])
    assert_rows(
        items.items_to_json(decoded_df),
        [("k", '{"a":' + "[" * depth + "1" + "]" * depth + "}")],
    )


DEEPLY_NESTED_JSON = "[" * 5000 + "]" * 5000
VERBATIM_JSON_VALUES = [
    "1.50",
    "1e999",
    "-0",
    "0.10000000000000000000001",
    "9" * 2000,
    "[1.10,1E3]",
    DEEPLY_NESTED_JSON,
]


def test_numbers_are_preserved_verbatim_at_any_length_and_depth(frame):
    lines_df = frame(
        [(text, f'{{"id": {text} }}') for text in VERBATIM_JSON_VALUES],
        "text string, item string",
    )
    assert_rows(
        json_to_rows(lines_df, "item", ["id"]).select("text", "id"),
        zip(*[VERBATIM_JSON_VALUES] * 2),
    )
    tagged = [
        (text, f'{{"Id":{{"S":"k"}},"n":{{"N":{text}}}}}')
        for text in VERBATIM_JSON_VALUES
    ]
    source_df = frame(tagged, "text string, item string")
    attributes_df = items.explode_attributes(
        items.decode_items(source_df).accepted, "text"
    ).filter("tag = 'N'")
    assert_rows(
        attributes_df.select("text", "attr_value"), zip(*[VERBATIM_JSON_VALUES] * 2)
    )
    assert_rows(
        items.validate_keys(source_df).select("item_id", "reason").distinct(),
        [("k", None)],
    )


def test_change_feed_detects_change_in_least_significant_digit(frame):
    old = "0.10000000000000000001"
    new = "0.10000000000000000002"
    before, after = (
        f'{{"Id":{{"S":"k"}},"n":{{"N":{number}}}}}' for number in (old, new)
    )
    puts_df = frame([(1, after)], "seq bigint, item string")
    changes_df = build_change_feed(frame([("k", before)], KV_ITEMS), puts_df)
    assert_rows(changes_df, [(1, "n", "k", "changed", old, new)])


def test_typical_items_are_decoded_without_python_fallback(frame, monkeypatch):
    monkeypatch.setattr("tallydock.functions.items.exact_attributes", lambda item: {})
    typical_item = '{"Id":{"S":"🌿 12:30"},"n":{"N":"1.50"},"m":{"M":{"a":{"N":7}}}}'
    decoded = items.decode_items(
        frame([("a", typical_item), ("b", '{"n":{"N":1.50}}')], KV_ITEMS)
    )
    assert_rows(
        decoded.accepted.selectExpr("item_id", "size(attributes)"), [("a", 3), ("b", 0)]
    )


def test_counts_attribute_type_mismatches(frame):
    cases = {
        "fits": {"n": {"S": " -1.5 "}, "set": {"SS": ["b", "a"]}},
        "null": {"n": {"NULL": True}},
        "misfits": {"n": {"BOOL": True}, "set": {"L": [{"S": "a"}]}},
        "not strings": {"set": {"SS": [1]}},
    }
    source_df = frame(
        [(key, json.dumps(item)) for key, item in cases.items()], KV_ITEMS
    )
    attribute_specs = [("n", "n", "double"), ("set", "set", "array<string>")]
    assert_rows(
        extract_typed_attributes(
            items.decode_items(source_df).accepted, attribute_specs
        ),
        [
            ("fits", -1.5, ["b", "a"], 0),
            ("null", None, None, 0),
            ("misfits", None, None, 2),
            ("not strings", None, None, 1),
        ],
    )


def test_read_item_lines_extracts_keys_and_raises_on_invalid_key(spark, land):
    bucket = land({"good/a": '{"Id":{"S":"k"}}\n\n', "bad/a": '{"Id":{"N":"1"}}\n'})
    assert_rows(read_item_lines(spark, f"{bucket}/good"), [("k", '{"Id":{"S":"k"}}')])
    with pytest.raises(Exception, match="key_type"):
        read_item_lines(spark, f"{bucket}/bad").collect()
