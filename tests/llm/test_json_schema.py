import json
import random
import re

from pyspark.sql import functions as F

from martsmith.llm.json_schema import find_schema_violations
from tests.support import create_df

OPTIONAL_PLACE_SCHEMA = {
    "$defs": {"a/place": {"type": "object", "required": ["city"]}},
    "properties": {"to": {"anyOf": [{"$ref": "#/$defs/a~1place"}, {"type": "null"}]}},
}
PATTERN_PROPERTIES_SCHEMA = {
    "patternProperties": {"^n_": {"type": "integer"}},
    "additionalProperties": False,
}
CONDITIONAL_SCHEMA = {
    "if": {"type": "string"},
    "then": {"minLength": 2},
    "else": {"minimum": 2},
}
RECURSIVE_SCHEMA = {"type": ["array", "integer"], "items": {"$ref": "#"}}


def collect_violations(spark, cases):
    df = create_df(
        spark,
        "schema string, value string",
        [(json.dumps(case[0]), json.dumps(case[1])) for case in cases],
    )
    return [
        row[0]
        for row in df.select(
            find_schema_violations(F.parse_json("value"), F.parse_json("schema"))
        ).collect()
    ]


def test_each_keyword_reports_expected_violations(spark):
    cases = [
        (OPTIONAL_PLACE_SCHEMA, {"to": None}, []),
        (OPTIONAL_PLACE_SCHEMA, {"to": {"city": "Oslo"}}, []),
        (OPTIONAL_PLACE_SCHEMA, {"to": {}}, ["$.to: fails anyOf"]),
        (
            RECURSIVE_SCHEMA,
            json.loads("[" * 30 + '1, "x"' + "]" * 30),
            ["$" + "[0]" * 29 + "[1]: wrong type"],
        ),
        ({"oneOf": [{"type": "number"}, {"type": "integer"}]}, 1, ["$: fails oneOf"]),
        ({"not": {"const": None}}, None, ["$: fails not"]),
        (
            {"allOf": [{"minimum": 2}, {"const": 3}]},
            1,
            ["$: out of range", "$: not the constant"],
        ),
        ({"exclusiveMaximum": 1}, 1, ["$: out of range"]),
        (
            {"items": {"multipleOf": 0.01}},
            [0.07, "0.075", 0.075],
            ["$[2]: not a multiple"],
        ),
        (
            {"uniqueItems": True},
            [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}],
            ["$: repeats an item"],
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": False},
            ["a", 1],
            ["$[1]: not allowed"],
        ),
        ({"dependentRequired": {"a": ["b"], "c": ["d"]}}, {"a": 1}, ["$: lacks b"]),
        ({"minProperties": 1}, {}, ["$: wrong property count"]),
        ({"$ref": "#"}, 1, ["$: can't check $ref"]),
        ({"$ref": "#/$defs/absent"}, 1, ["$: can't check $ref"]),
        ({"$ref": "other.json#/a", "a": {}}, 1, ["$: can't check $ref"]),
        ({"anyOf": [{"pattern": "("}]}, "a", ["$: can't check pattern"]),
        (
            {"items": {"pattern": r"^\d{2}"}},
            ["12x", 1, "x12"],
            ["$[2]: doesn't match the pattern"],
        ),
        (
            {"pattern": "^[ab]*$"},
            "ab" * 100_000 + "c",
            ["$: doesn't match the pattern"],
        ),
        (
            {"items": {"pattern": "^(a|b)*$"}},
            ["ab" * 500, "ab" * 100_000],
            ["$[1]: can't check pattern"],
        ),
        (
            PATTERN_PROPERTIES_SCHEMA,
            {"n_a": 1, "n_b": "1", "x": 1},
            ["$.n_b: wrong type", "$.x: not allowed"],
        ),
        (
            {"patternProperties": {"[": False}},
            {"a": 1},
            ["$: can't check patternProperties"],
        ),
        (
            {"propertyNames": {"maxLength": 1}},
            {"a": 1, "bc": 2},
            ["$.bc (name): wrong length"],
        ),
        (
            {"dependentSchemas": {"a": {"required": ["b"]}, "c": False}},
            {"a": None},
            ["$: lacks b"],
        ),
        ({"items": CONDITIONAL_SCHEMA}, ["ab", 2, "a"], ["$[2]: fails then"]),
        (CONDITIONAL_SCHEMA, 1, ["$: fails else"]),
        ({"then": False, "else": False}, 1, []),
        (
            {"items": {"contains": {"const": 1}, "maxContains": 1}},
            [[1, 2], "x", [1, 1]],
            ["$[2]: fails contains"],
        ),
        ({"contains": True}, [], ["$: fails contains"]),
        ({"contains": False, "minContains": 0}, [1], []),
        ({"unevaluatedItems": False}, [1], ["$: can't check unevaluatedItems"]),
    ]
    assert collect_violations(spark, cases) == [expected for _, _, expected in cases]


def is_valid(value, schema, root):
    """Recursively validate ``value``, as a reference implementation of the keywords used by ``random_schema``."""
    if isinstance(schema, bool):
        return schema
    json_type = {
        dict: "object",
        list: "array",
        int: "integer",
        str: "string",
        type(None): "null",
    }[type(value)]
    validators = {
        "type": lambda rule: json_type == rule,
        "const": lambda rule: value == rule,
        "exclusiveMinimum": lambda rule: json_type != "integer" or value > rule,
        "required": lambda rule: json_type != "object" or set(rule) <= set(value),
        "items": lambda rule: json_type != "array"
        or all(is_valid(item, rule, root) for item in value),
        "properties": lambda rule: json_type != "object"
        or all(is_valid(value[k], rule.get(k, True), root) for k in value),
        "allOf": lambda rule: all(
            is_valid(value, subschema, root) for subschema in rule
        ),
        "anyOf": lambda rule: any(
            is_valid(value, subschema, root) for subschema in rule
        ),
        "oneOf": lambda rule: sum(
            is_valid(value, subschema, root) for subschema in rule
        )
        == 1,
        "not": lambda rule: not is_valid(value, rule, root),
        "$ref": lambda _: is_valid(value, root, root),
        "pattern": lambda rule: json_type != "string" or re.search(rule, value),
        "contains": lambda rule: json_type != "array"
        or any(is_valid(item, rule, root) for item in value),
        "propertyNames": lambda rule: json_type != "object"
        or all(is_valid(name, rule, root) for name in value),
        "if": lambda rule: is_valid(
            value, schema["then" if is_valid(value, rule, root) else "else"], root
        ),
    }
    return all(
        validators[keyword](rule)
        for keyword, rule in schema.items()
        if keyword not in ("then", "else")
    )


def random_value(rng, depth):
    if depth == 0 or rng.random() < 0.3:
        return rng.choice([0, 1, 2, "a", None])
    members = {
        key: random_value(rng, depth - 1) for key in rng.sample("ab", rng.randrange(3))
    }
    return rng.choice([members, list(members.values())])


def random_schema(rng, depth):
    rules = {
        "type": rng.choice(["object", "array", "integer"]),
        "const": random_value(rng, 0),
    }
    rules |= {"exclusiveMinimum": 0, "required": ["a"], "pattern": "^b"}
    if depth:
        rules |= {
            name: [random_schema(rng, depth - 1) for _ in "ab"]
            for name in ("allOf", "anyOf", "oneOf")
        }
        subschema = rng.choice([{"$ref": "#"}, random_schema(rng, depth - 1)])
        rules |= {
            "not": random_schema(rng, depth - 1),
            "items": subschema,
            "properties": {"a": subschema, "b": False},
        }
        rules |= {"contains": subschema, "propertyNames": subschema, "if": rules["not"]}
    schema = dict(rng.sample(list(rules.items()), rng.choice([1, 1, 2])))
    return (
        schema | dict(zip(("then", "else"), rules["anyOf"]))
        if "if" in schema
        else schema
    )


def test_nested_combinators_and_recursive_refs_match_reference_validator(spark):
    rng = random.Random(2)
    schemas = [random_schema(rng, 3) for _ in range(300)]
    cases = [(schema, random_value(rng, 3)) for schema in schemas for _ in range(8)]
    expected = [is_valid(value, schema, schema) for schema, value in cases]
    assert 0.3 < sum(expected) / len(cases) < 0.7
    assert [
        violations == [] for violations in collect_violations(spark, cases)
    ] == expected
