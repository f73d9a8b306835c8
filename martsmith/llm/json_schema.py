"""JSON Schema validation with per-row schemas, implemented as a single column expression over variants.

Column expressions can't recurse, so validation is breadth-first: each level is an array of values and the schemas
they must satisfy. Violations under a subschema of ``anyOf``, ``oneOf``, ``not``, ``if`` or ``contains`` are tagged with
that *branch*. These combinators are resolved at the end, innermost first, by counting their branches with no violations.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_EXACT = "decimal(38, 18)"
_KEYWORDS_TYPE = (
    f"struct<type: variant, enum: {_ARRAY}, const: variant, `$ref`: string,"
    f" allOf: {_ARRAY}, anyOf: {_ARRAY}, oneOf: {_ARRAY}, `not`: variant, `if`: variant, `then`: variant,"
    f" `else`: variant, properties: {_OBJECT}, patternProperties: {_OBJECT}, additionalProperties: variant,"
    " propertyNames: variant, minProperties: long, maxProperties: long, required: array<string>,"
    f" dependentRequired: map<string, array<string>>, dependentSchemas: {_OBJECT},"
    f" items: variant, prefixItems: {_ARRAY}, minItems: long, maxItems: long, uniqueItems: boolean,"
    " contains: variant, minContains: int, maxContains: int,"
    " minimum: double, maximum: double, exclusiveMinimum: double, exclusiveMaximum: double, multipleOf: double,"
    " minLength: long, maxLength: long, pattern: string>"
)
_VIOLATIONS_TYPE = "array<struct<branch: string, message: string>>"
# A combinator is skipped if its ``only_if`` branch fails or its ``unless`` branch passes.
_COMBINATOR_TYPE = f"struct<failure: {_VIOLATIONS_TYPE}, branches: array<string>, least: int, most: int, only_if: string, unless: string>"
_ROOT_BRANCH = ""
# Unsupported validation keywords. They are reported so that values don't silently pass unvalidated.
_UNSUPPORTED_KEYWORDS = [
    "dependencies",
    "additionalItems",
    "unevaluatedItems",
    "unevaluatedProperties",
    "$dynamicRef",
]
# Minimum and maximum number of subschemas that a value may match.
_UNBOUNDED = 2**31 - 1
_MATCH_COUNT_BOUNDS = {"anyOf": (1, _UNBOUNDED), "oneOf": (1, 1), "not": (0, 0)}
_BRANCHING_KEYWORDS = (*_MATCH_COUNT_BOUNDS, "if", "then", "else", "contains")
# Java's regex engine uses stack space for each repetition of a group, so long strings can overflow the stack.
_REPEATED_GROUP = r"\)[*+{]"
_MAX_TEXT_FOR_REPEATED_GROUP = 1000
# JSON type by the first character of the serialized value; any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def _build_validation_task(
    path: Column,
    value: Column,
    schema: Column,
    branch: Column,
    visited_refs: Column | None = None,
) -> Column:
    """Pair a value with a schema it must satisfy. ``visited_refs`` lists the references followed for this value."""
    visited_refs = (
        F.array().cast("array<string>") if visited_refs is None else visited_refs
    )
    fields = {
        "path": path,
        "value": value,
        "schema": schema,
        "branch": branch,
        "followed": visited_refs,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _parse_node(task: Column, name: Column) -> Column:
    """Convert a validation task to a uniquely named node, parsing its value and schema once."""
    type_map = F.create_map(
        *(F.lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair)
    )
    value = task["value"]
    return F.struct(
        *(
            task[field].alias(field)
            for field in ("path", "value", "schema", "branch", "followed")
        ),
        name.alias("name"),
        F.coalesce(type_map[F.left(F.to_json(value), F.lit(1))], F.lit("number")).alias(
            "type"
        ),
        value.try_cast(_OBJECT).alias("members"),
        value.try_cast(_ARRAY).alias("elements"),
        task["schema"].try_cast(_KEYWORDS_TYPE).alias("rules"),
    )


def _build_violation(node: Column, message: Column, branch: Column) -> Column:
    return F.struct(
        branch.alias("branch"),
        F.concat(node["path"], F.lit(": "), message).alias("message"),
    )


def _resolve_ref(node: Column, root_schema: Column) -> Column:
    """Resolve ``$ref`` against the root schema. Return null if the reference is unresolvable or circular."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return F.coalesce(
            schema.try_cast(_OBJECT)[key],
            F.get(schema.try_cast(_ARRAY), token.try_cast("int")),
        )

    pointer = node["rules"]["$ref"]
    target = F.aggregate(
        F.regexp_extract_all(pointer, F.lit("/([^/]*)")), root_schema, resolve_token
    )
    return F.when(
        pointer.rlike("^#(/|$)") & ~F.array_contains(node["followed"], pointer), target
    )


def _try_match_pattern(text: Column, pattern: Column) -> Column:
    """Return whether the pattern occurs in the text, or null if it is malformed or could overflow the stack."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    is_safe = (F.length(text) <= _MAX_TEXT_FOR_REPEATED_GROUP) | ~pattern.rlike(
        _REPEATED_GROUP
    )
    return F.when(pattern.isNotNull() & is_safe, F.regexp_like(text, compiled))


def _get_string_value(node: Column) -> Column:
    return F.when(node["type"] == "string", node["value"].try_cast("string"))


def _find_rule_violations(node: Column) -> Column:
    value = node["value"]
    json_type = node["type"]
    rules = node["rules"]
    number = F.when(json_type == "number", value.try_cast("double"))
    item_count = F.array_size(node["elements"])
    keys = F.map_keys(node["members"])
    divisor = rules["multipleOf"]
    allowed_types = F.coalesce(
        rules["type"].try_cast("array<string>"),
        F.array(rules["type"].try_cast("string")),
    )
    distinct_count = F.array_size(
        F.array_distinct(F.transform(node["elements"], lambda item: F.to_json(item)))
    )
    remainder = F.coalesce(
        F.try_mod(value.try_cast(_EXACT), divisor.try_cast(_EXACT)),
        F.try_mod(number, divisor),
    )

    def is_out_of_bounds(actual: Column, min_keyword: str, max_keyword: str) -> Column:
        return (rules[min_keyword] > actual) | (rules[max_keyword] < actual)

    violates_exclusive_bounds = (rules["exclusiveMinimum"] >= number) | (
        rules["exclusiveMaximum"] <= number
    )
    violation_conditions = {
        "not allowed": rules.isNull() & (F.to_json(node["schema"]) == "false"),
        "wrong type": ~F.arrays_overlap(
            allowed_types,
            F.array(json_type, F.when(number % 1 == 0, "integer").otherwise(json_type)),
        ),
        "not in enum": ~F.exists(
            rules["enum"], lambda option: F.to_json(option) == F.to_json(value)
        ),
        "not the constant": F.to_json(rules["const"]) != F.to_json(value),
        "out of range": is_out_of_bounds(number, "minimum", "maximum")
        | violates_exclusive_bounds,
        "not a multiple": divisor.isNotNull() & number.isNotNull() & (remainder != 0),
        "wrong length": is_out_of_bounds(
            F.length(_get_string_value(node)), "minLength", "maxLength"
        ),
        "doesn't match the pattern": ~_try_match_pattern(
            _get_string_value(node), rules["pattern"]
        ),
        "wrong item count": is_out_of_bounds(item_count, "minItems", "maxItems"),
        "repeats an item": F.when(rules["uniqueItems"], distinct_count < item_count),
        "wrong property count": is_out_of_bounds(
            F.array_size(keys), "minProperties", "maxProperties"
        ),
    }
    dependent_required = F.map_filter(
        rules["dependentRequired"], lambda key, _: F.array_contains(keys, key)
    )
    missing_keys = F.array_except(
        _concat_arrays(rules["required"], F.flatten(F.map_values(dependent_required))),
        keys,
    )
    messages = _concat_arrays(
        F.array_compact(
            F.array(
                *(
                    F.when(is_violated, message)
                    for message, is_violated in violation_conditions.items()
                )
            )
        ),
        F.transform(missing_keys, lambda name: F.concat(F.lit("lacks "), name)),
    )
    return F.transform(
        messages, lambda message: _build_violation(node, message, node["branch"])
    )


def _find_uncheckable_rules(node: Column, root_schema: Column) -> Column:
    """Report rules that can't be evaluated. They go on the root branch, since their own branch's result is unknown."""
    rules = node["rules"]

    def has_uncheckable_key(pattern: Column) -> Column:
        return F.exists(
            F.map_keys(node["members"]),
            lambda name: _try_match_pattern(name, pattern).isNull(),
        )

    has_pattern = rules["pattern"].isNotNull() & (node["type"] == "string")
    keywords = _concat_arrays(
        F.filter(
            F.map_keys(node["schema"].try_cast(_OBJECT)),
            lambda keyword: keyword.isin(_UNSUPPORTED_KEYWORDS),
        ),
        F.when(
            rules["$ref"].isNotNull() & _resolve_ref(node, root_schema).isNull(),
            F.lit(["$ref"]),
        ),
        F.when(
            has_pattern
            & _try_match_pattern(_get_string_value(node), rules["pattern"]).isNull(),
            F.lit(["pattern"]),
        ),
        F.when(
            F.exists(F.map_keys(rules["patternProperties"]), has_uncheckable_key),
            F.lit(["patternProperties"]),
        ),
    )
    return F.transform(
        keywords,
        lambda name: _build_violation(
            node, F.concat(F.lit("can't check "), name), F.lit(_ROOT_BRANCH)
        ),
    )


def _build_branch_tasks(node: Column, keyword: str) -> Column:
    """Build one validation task per branch of a combinator. Return null if the keyword doesn't apply to the node."""
    keyword_value = node["rules"][keyword]

    def build_branch_id(index: Column) -> Column:
        return F.concat_ws(" ", node["name"], F.lit(keyword), index.cast("string"))

    def build_task(schema: Column, index: Column) -> Column:
        return _build_validation_task(
            node["path"],
            node["value"],
            schema,
            build_branch_id(index),
            node["followed"],
        )

    if keyword == "contains":
        tasks = F.transform(
            node["elements"],
            lambda item, index: _build_validation_task(
                node["path"], item, keyword_value, build_branch_id(index)
            ),
        )
    else:
        tasks = F.transform(
            keyword_value if keyword in ("anyOf", "oneOf") else F.array(keyword_value),
            build_task,
        )
    return F.when(keyword_value.isNotNull(), tasks)


def _build_combinators(node: Column) -> Column:
    rules = node["rules"]
    if_branch = F.get(_build_branch_tasks(node, "if")["branch"], 0)

    def build_combinator(
        keyword: str,
        min_matches: Column | int,
        max_matches: Column | int,
        only_if=None,
        unless=None,
    ) -> Column:
        failure = F.array(
            _build_violation(node, F.lit(f"fails {keyword}"), node["branch"])
        )
        branches = _build_branch_tasks(node, keyword)["branch"]
        return F.when(
            branches.isNotNull(),
            F.struct(
                failure,
                branches,
                *map(F.lit, (min_matches, max_matches, only_if, unless)),
            ),
        )

    combinators = [
        *(
            build_combinator(keyword, *bounds)
            for keyword, bounds in _MATCH_COUNT_BOUNDS.items()
        ),
        F.when(
            if_branch.isNotNull(), build_combinator("then", 1, 1, only_if=if_branch)
        ),
        F.when(if_branch.isNotNull(), build_combinator("else", 1, 1, unless=if_branch)),
        build_combinator(
            "contains",
            F.coalesce(rules["minContains"], F.lit(1)),
            F.coalesce(rules["maxContains"], F.lit(_UNBOUNDED)),
        ),
    ]
    return F.array_compact(
        F.array(*(combinator.cast(_COMBINATOR_TYPE) for combinator in combinators))
    )


def _build_child_tasks(node: Column, root_schema: Column) -> Column:
    """Build the next level's nodes for the value's properties, property names, items and in-place subschemas."""
    path = node["path"]
    rules = node["rules"]
    branch = node["branch"]

    def build_property_tasks(entry: Column) -> Column:
        name = entry["key"]
        child_path = F.concat(path, F.lit("."), entry["key"])
        pattern_schemas = F.map_values(
            F.map_filter(
                rules["patternProperties"],
                lambda pattern, _: _try_match_pattern(name, pattern),
            )
        )
        fallback_schema = F.when(
            F.get(pattern_schemas, 0).isNull(), rules["additionalProperties"]
        )
        schemas = _concat_arrays(
            F.array(F.coalesce(rules["properties"][name], fallback_schema)),
            pattern_schemas,
        )
        name_task = _build_validation_task(
            F.concat(child_path, F.lit(" (name)")),
            name.cast("variant"),
            rules["propertyNames"],
            branch,
        )
        return _concat_arrays(
            F.transform(
                schemas,
                lambda schema: _build_validation_task(
                    child_path, entry["value"], schema, branch
                ),
            ),
            F.when(rules["propertyNames"].isNotNull(), F.array(name_task)),
        )

    def build_item_task(value: Column, index: Column) -> Column:
        schema = F.coalesce(F.get(rules["prefixItems"], index), rules["items"])
        return _build_validation_task(
            F.concat(path, F.lit("["), index.cast("string"), F.lit("]")),
            value,
            schema,
            branch,
        )

    visited_refs = F.array_append(node["followed"], rules["$ref"])
    ref_task = _build_validation_task(
        path, node["value"], _resolve_ref(node, root_schema), branch, visited_refs
    )
    dependent_schemas = F.map_filter(
        rules["dependentSchemas"],
        lambda name, _: F.map_contains_key(node["members"], name),
    )
    subschemas = _concat_arrays(rules["allOf"], F.map_values(dependent_schemas))
    tasks = _concat_arrays(
        F.flatten(F.transform(F.map_entries(node["members"]), build_property_tasks)),
        F.transform(node["elements"], build_item_task),
        F.when(rules["$ref"].isNotNull(), F.array(ref_task)),
        F.transform(
            subschemas,
            lambda schema: _build_validation_task(
                path, node["value"], schema, branch, node["followed"]
            ),
        ),
        *(_build_branch_tasks(node, keyword) for keyword in _BRANCHING_KEYWORDS),
    )
    tasks_with_schema = F.filter(tasks, lambda task: task["schema"].isNotNull())
    return F.transform(
        tasks_with_schema,
        lambda task, index: _parse_node(
            task, F.concat_ws(".", node["name"], index.cast("string"))
        ),
    )


def _resolve_violations(state: Column) -> Column:
    def apply_combinator(violations: Column, combinator: Column) -> Column:
        match_count = F.size(
            F.array_except(combinator["branches"], violations["branch"])
        )
        has_failed = partial(F.array_contains, violations["branch"])
        is_skipped = has_failed(combinator["only_if"]) | ~has_failed(
            combinator["unless"]
        )
        is_satisfied = (
            match_count.between(combinator["least"], combinator["most"]) | is_skipped
        )
        return F.when(is_satisfied, violations).otherwise(
            F.concat(violations, combinator["failure"])
        )

    violations = F.aggregate(
        F.reverse(state["choices"]), state["found"], apply_combinator
    )
    return F.filter(violations, lambda violation: violation["branch"] == _ROOT_BRANCH)[
        "message"
    ]


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Messages like ``$.city: wrong type`` for all that a variant breaks of a variant schema, level by level.

    It follows JSON Schema 2020-12 to any depth: types, ``enum`` and ``const``, bounds on numbers, lengths and
    counts, patterns in Java's dialect, the rules for properties and items, ``allOf``, ``anyOf``, ``oneOf``, ``not``,
    ``if``, dependent schemas, and ``$ref`` within the schema, recursive or not. A number beyond the range of a double
    counts as the string ``"Infinity"``.

    These are reported as ``can't check``: any other constraint, a reference that leads nowhere or in a circle, a
    malformed pattern, and a pattern that repeats a group if the text has over 1,000 characters.
    """

    def validate_level(state: Column, _: Column) -> Column:
        def flat_map_nodes(func: Callable[[Column], Column]) -> Column:
            return F.flatten(F.transform(state["level"], func))

        violations = flat_map_nodes(
            lambda node: _concat_arrays(
                _find_rule_violations(node),
                _find_uncheckable_rules(node, state["root"]),
            )
        )
        next_state = F.struct(
            state["root"].alias("root"),
            flat_map_nodes(lambda node: _build_child_tasks(node, state["root"])).alias(
                "level"
            ),
            F.concat(state["found"], violations).alias("found"),
            F.concat(state["choices"], flat_map_nodes(_build_combinators)).alias(
                "choices"
            ),
        )
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    def build_iteration_range(variant: Column, bracket_pattern: str) -> Column:
        return F.sequence(
            F.lit(0), F.regexp_count(F.to_json(variant), F.lit(bracket_pattern))
        )

    # Each nesting depth of the value needs at most one traversal level per object in the schema.
    def traverse_schema(state: Column, _: Column) -> Column:
        next_state = F.aggregate(
            build_iteration_range(state["root"], r"\{"), state, validate_level
        )
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    root_tasks = F.array(
        _build_validation_task(F.lit("$"), value, schema, F.lit(_ROOT_BRANCH))
    )
    initial_state = F.struct(
        schema.alias("root"),
        F.transform(root_tasks, lambda task: _parse_node(task, F.lit("0"))).alias(
            "level"
        ),
        F.array().cast(_VIOLATIONS_TYPE).alias("found"),
        F.array().cast(f"array<{_COMBINATOR_TYPE}>").alias("choices"),
    )
    return F.aggregate(
        build_iteration_range(value, r"[{\[]"),
        initial_state,
        traverse_schema,
        _resolve_violations,
    )
