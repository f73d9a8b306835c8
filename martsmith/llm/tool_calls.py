"""Format chats with tool calls as canonical JSON, using only DataFrame operations.

Logs store calls and results in chronological or arbitrary order. Training requires every call to be validated,
ordered after its dependencies, and followed by its result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.json_schema import find_schema_violations
from martsmith.operators.joins import lookup, union_all
from martsmith.sources.folders import materialize
from martsmith.sources.table import Table

MESSAGES = Table(
    "messages",
    {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
        "tool_calls": "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>",
        "tool_call_id": "string",
    },
)
TOOLS = Table("tools", {"name": "string", "parameters": "string"})

_MESSAGE_KEY = ["conv_id", "turn", "message"]
_CALL_KEY = ["conv_id", "call_id"]
_POSITION_EXPR = "struct(turn, message, place)"
_EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"


def _entries(
    df: DataFrame,
    json: str = _EMPTY_STRING_ARRAY,
    issues: str = _EMPTY_STRING_ARRAY,
    n_messages: str = "0",
    n_calls: str = "0",
) -> DataFrame:
    """Project rows to the transcript entry schema. The ``json`` fragments are later joined with commas."""
    counts = f"{n_calls} AS n_calls", f"{n_messages} AS n_messages"
    return df.selectExpr(
        *_MESSAGE_KEY, *counts, f"{json} AS json", f"{issues} AS issues"
    )


def _build_message_entries(messages: DataFrame) -> DataFrame:
    """Serialize each message's text and role. Objects with calls stay unclosed, to avoid shuffling text with calls."""
    serialized = messages.selectExpr(
        "*", "to_json(named_struct('content', text, 'role', role)) AS object"
    )
    unclosed = "array_remove(array(left(object, length(object) - 1)), '{')"
    return _entries(
        serialized,
        f"if(array_size(tool_calls) > 0, {unclosed}, array(object))",
        n_messages="1",
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call. ``opening`` supplies the opening brace if the message has no text or role."""
    opening = "if(text IS NULL AND role IS NULL, '{', '') AS opening"
    return messages.selectExpr(
        *_MESSAGE_KEY, opening, "posexplode(tool_calls) AS (place, call)"
    ).selectExpr(
        "* EXCEPT (call)",
        "call.id AS call_id",
        "call.name",
        "call.arguments",
        "array_distinct(array_compact(coalesce(call.depends_on, array()))) AS depends_on",
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the position of the first call (``owns``) and the first result (``answer``) for each call id.

    Both sides are deduplicated to one row per id first, so the hash join has no skewed keys.
    """
    first_calls = (
        calls.dropna(subset=_CALL_KEY)
        .groupBy(*_CALL_KEY)
        .agg(F.expr(f"min({_POSITION_EXPR}) AS owns"))
    )
    first_results = results.groupBy(*_CALL_KEY).agg(
        F.expr("min(struct(turn, message, text)) AS answer")
    )
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _validate_calls(
    calls: DataFrame, matches: DataFrame, tools: DataFrame
) -> DataFrame:
    """Add each call's result (``answer``) and validation ``issues``."""
    schemas = (
        TOOLS.conform(tools)
        .groupBy("name")
        .agg(F.expr("min(parameters) AS parameters"))
    )
    enriched = lookup(lookup(calls, matches, _CALL_KEY), schemas, "name")
    is_first_call = F.expr(f"owns <=> {_POSITION_EXPR}")
    arguments = F.try_parse_json("arguments")
    schema = F.try_parse_json("parameters")
    call_issues = F.array(
        F.when(F.isnull("owns"), "can't be linked").when(
            ~is_first_call, "repeats an id"
        ),
        F.when(is_first_call & F.isnull("answer"), "has no result"),
        F.when(schema.isNull(), "unknown tool"),
        F.when(arguments.isNull(), "arguments aren't JSON"),
    )
    violations = F.coalesce(
        F.when(arguments.isNotNull(), find_schema_violations(arguments, schema)),
        F.array(),
    )
    issues = F.concat(F.array_compact(call_issues), violations)
    return enriched.withColumns(
        {"issues": issues, "answer": F.when(is_first_call, F.col("answer"))}
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls by their dependencies within the message (Kahn's algorithm), omitting those blocked by a cycle."""

    def append_ready_calls(acc: Column, _: Column) -> Column:
        def is_ready(call: Column) -> Column:
            pending_deps = F.array_intersect(
                F.array_except(call["depends_on"], acc["call_id"]), calls["call_id"]
            )
            return ~F.array_contains(acc["place"], call["place"]) & (
                F.size(pending_deps) == 0
            )

        return F.when(F.size(acc) == F.size(calls), acc).otherwise(
            F.concat(acc, F.filter(calls, is_ready))
        )

    return F.aggregate(calls, F.slice(calls, 1, 0), append_ready_calls)


def _build_tool_call_entries(validated_calls: DataFrame) -> DataFrame:
    """Complete each tool-calling message with its sorted calls, followed by their results in the same order."""
    call = "struct(place, call_id, name, arguments, depends_on, answer, issues)"
    ordered = (
        validated_calls.groupBy(*_MESSAGE_KEY, "opening")
        .agg(F.expr(f"sort_array(collect_set({call})) AS listed"))
        .withColumn("placed", _topological_sort(F.col("listed")))
        .selectExpr(
            "*",
            "filter(listed, c -> NOT array_contains(placed.place, c.place)) AS stuck",
        )
        .selectExpr("*", "concat(placed, stuck) AS calls")
    )
    arguments = "coalesce(try_parse_json(c.arguments), CAST(c.arguments AS variant))"
    requests = f"transform(calls, c -> named_struct('arguments', {arguments}, 'id', c.call_id, 'name', c.name))"
    message = f"""concat(opening, '"tool_calls":', to_json({requests}), '}}')"""
    result = "named_struct('content', c.answer.text, 'name', c.name, 'role', 'tool', 'tool_call_id', c.call_id)"
    results = (
        f"transform(filter(calls, c -> c.answer IS NOT NULL), c -> to_json({result}))"
    )
    call_issues = "flatten(transform(calls, c -> transform(c.issues, issue -> concat_ws(': ', c.call_id, issue))))"
    cycle_issues = (
        "transform(stuck, c -> concat_ws(': ', c.call_id, 'waits on a cycle'))"
    )
    counts = "size(array_compact(calls.answer))", "size(calls)"
    return _entries(
        ordered,
        f"array_prepend({results}, {message})",
        f"concat({call_issues}, {cycle_issues})",
        *counts,
    )


def _find_broken_references(
    calls: DataFrame, results: DataFrame, matches: DataFrame
) -> DataFrame:
    """Report orphaned results, and dependencies on calls that are unknown or in a later message."""
    dependencies = calls.selectExpr(
        *_MESSAGE_KEY, "call_id AS caller", "explode(depends_on) AS call_id"
    )
    already_called = "struct(owns.turn, owns.message) <= struct(turn, message)"
    unmet = lookup(
        dependencies,
        matches.drop("answer"),
        _CALL_KEY,
        "left_anti",
        where=already_called,
    )
    orphans = lookup(
        results,
        matches.selectExpr(*_CALL_KEY, "answer.message AS message"),
        [*_CALL_KEY, "message"],
        "left_anti",
    )
    unmet_issue = "array(concat_ws(': ', caller, 'needs ' || call_id || ', which was not called before'))"
    orphan_issue = "array(concat_ws(': ', call_id, 'result without a call of its own'))"
    return _entries(unmet, issues=unmet_issue).union(
        _entries(orphans, issues=orphan_issue)
    )


def _assign_parts_and_shards(
    entries: DataFrame, messages: DataFrame, part_turns: int
) -> DataFrame:
    """Add ``part`` and ``shard``, which limit each group to roughly twice ``part_turns`` messages."""
    part = F.expr(f"struct(conv_id, floor(turn / {part_turns}) AS part) AS section")
    oversized_parts = (
        messages.groupBy(part).count().filter(F.col("count") > 2 * part_turns)
    )
    shard = F.expr(f"coalesce(pmod(message, count div {part_turns}), 0) AS shard")
    return lookup(
        entries.select("*", part), materialize(oversized_parts), "section"
    ).select(*entries.columns, "section.part", shard)


def format_chats(
    messages: DataFrame, tools: DataFrame, part_turns: int = 1024
) -> DataFrame:
    """Format each conversation as a JSON transcript.

    The output columns are ``conv_id``, ``part``, ``shard``, ``n_messages``, ``n_calls``, ``issues`` and ``json``.

    ``messages`` has the columns of ``MESSAGES``; a result is a message with role ``tool``. ``tools`` has each tool's
    ``name`` and the JSON schema of its ``parameters``. Other columns are ignored. ``json`` is canonical: keys are
    sorted recursively, there is no extra whitespace, and null fields are omitted. Text is never truncated.

    Bad data is reported in ``issues`` and never fails the job. For duplicate ids, the first call and result are
    matched; for duplicate tool names, the lexicographically smallest schema is used. Orphaned results are reported
    and dropped. Arguments that aren't valid JSON are kept as a string. Calls blocked by a dependency cycle come
    last in their message. Identical rows are deduplicated, and messages with the same turn are ordered by hash.
    Null conversation or call ids never match.

    To bound the data collected by one task, a conversation is split into one ``part`` per ``part_turns`` turns,
    with null turns in the null part. A part with more than twice that many rows is hash-partitioned into shards.
    Calls and results are matched across parts and shards.
    """
    df = MESSAGES.conform(messages).withColumn(
        "message", F.xxhash64(F.to_json(F.struct("*")))
    )
    is_result = F.col("role").eqNullSafe("tool")
    results = df.filter(is_result).withColumnRenamed("tool_call_id", "call_id")
    chat_messages = df.filter(~is_result)
    calls = _explode_calls(chat_messages)
    matches = materialize(_match_calls_to_results(calls, results))
    entries = union_all(
        [
            _build_message_entries(chat_messages),
            _build_tool_call_entries(_validate_calls(calls, matches, tools)),
            _find_broken_references(calls, results, matches),
        ]
    )
    parts = _assign_parts_and_shards(entries, df, part_turns).groupBy(
        "conv_id", "part", "shard"
    )
    sorted_entries = F.sort_array(
        F.collect_set(F.struct(*entries.drop("conv_id").columns))
    )
    return parts.agg(sorted_entries.alias("said")).selectExpr(
        "conv_id",
        "part",
        "shard",
        *(
            f"aggregate(said.{count}, 0L, (sum, n) -> sum + n) AS {count}"
            for count in ("n_messages", "n_calls")
        ),
        "flatten(said.issues) AS issues",
        """concat('{"messages":[', array_join(flatten(said.json), ','), ']}') AS json""",
    )
