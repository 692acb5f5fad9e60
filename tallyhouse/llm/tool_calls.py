"""Format tool-calling conversations using only Spark built-in functions.

Logs record tool results in arrival order. Training needs each result directly after its call, calls in dependency
order, arguments that match the tool's schema, and canonical JSON.
Each message stays in its own row throughout, so a conversation of any length is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm.json_values import (
    to_canonical_json,
    parse_strict_json,
    find_schema_violations,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import add_running_columns
from tallyhouse.operators.rows import deduplicate
from tallyhouse.scratch import materialize

_CALL_KEY = ["chat", "call_id"]
_MESSAGE_KEY = ["chat", "place"]

# Kahn's algorithm on the calls of one message: each step appends the calls that have no pending dependencies.
_TOPOLOGICAL_SORT_SQL = """
    aggregate(
        calls,
        named_struct('placed', slice(calls, 1, 0), 'waiting', calls, 'stuck', false),
        (state, step) -> if(state.stuck, state, transform(
            array(filter(state.waiting, call -> NOT nvl(arrays_overlap(call.depends_on, state.waiting.id), false))),
            ready -> named_struct(
                'placed', concat(state.placed, ready),
                'waiting', filter(state.waiting, call -> NOT array_contains(ready.written, call.written)),
                'stuck', size(ready) IN (0, size(state.waiting))
            )
        )[0]),
        state -> concat(
            transform(state.placed, call -> named_struct('call', call, 'in_cycle', false)),
            transform(state.waiting, call -> named_struct('call', call, 'in_cycle', true))
        )
    )"""


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Order, validate and serialise the messages of tool-calling conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (an array of ``id``, ``name``,
    ``arguments`` as JSON text, and ``depends_on``, an array of ids) and, for the role ``tool``, ``tool_call_id``.
    ``tools`` has ``name`` and ``parameters``, a JSON Schema (see `json_values.find_schema_violations`).

    Returns one row per message: ``conv_id``, ``position`` (zero-based), ``turn``, ``role``, ``json`` and ``problems``.
    Messages are ordered by turn, except that results follow their calling message in call order. Invalid messages
    are flagged rather than dropped. A call's problems are prefixed with its id and can be ``unknown tool``,
    ``malformed arguments`` (which are kept as a string), schema violations, ``repeated id`` (results link to the first
    call), ``no result``, ``several results``, ``dependency cycle`` and ``unmet dependency`` (no matching call in this
    or an earlier message). An unmatched result is flagged ``without a call`` and stays at its original turn.

    Null ids never match, null arguments become an empty object, and other null fields are omitted from the JSON. Rows
    with a null ``conv_id`` form one conversation, and null turns sort last. Identical rows are deduplicated, and other
    ties are broken by a row hash. Empty and very long texts are preserved. If a tool has conflicting schemas, the
    lexicographically smallest is used. Empty input returns no rows, and other columns are ignored.
    """
    deduped = materialize(_deduplicate_messages(messages), "messages")
    calls = materialize(_validate_calls(deduped, tools), "calls")
    result_counts = (
        deduped.filter("role = 'tool'")
        .groupBy(*_CALL_KEY)
        .agg(*named_exprs(n_results="count(*)"))
    )
    first_calls = (
        calls.filter("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(*named_exprs(first="min(struct(place, step))"))
    )
    links = first_calls.join(
        result_counts.hint("shuffle_hash"), _CALL_KEY, "left"
    ).fillna({"n_results": 0})
    links = materialize(links, "links")

    linked = deduped.join(_compute_message_positions(deduped, links), _MESSAGE_KEY)
    linked = linked.join(
        _aggregate_calls_by_message(calls, links), _MESSAGE_KEY, "left"
    )
    fields_sql = "to_json(struct(text AS content, role, call_id AS tool_call_id), map('ignoreNullFields', 'true'))"
    members_sql = "nullif(substring(fields, 2, length(fields) - 2), ''), '\"tool_calls\":' || calls_json"
    return linked.withColumn("fields", F.expr(fields_sql)).select(
        *"conv_id position turn role".split(),
        *named_exprs(
            json=f"'{{' || concat_ws(',', {members_sql}) || '}}'",
            problems="concat(nvl(call_problems, array()), if(is_stray, array('without a call'), array()))",
        ),
    )


def to_conversation_jsonl(
    linked: DataFrame, messages_per_line: int = 1000
) -> DataFrame:
    """Aggregate `link_tool_calls` output into ``{"messages":[...]}`` lines, splitting long conversations into parts.

    Returns ``conv_id``, ``part`` (zero-based), ``n_messages``, ``n_problems`` and ``json``.
    """
    messages_sql = (
        "array_join(sort_array(collect_list(struct(position, json))).json, ',')"
    )
    return linked.groupBy(
        "conv_id", *named_exprs(part=f"position div {messages_per_line:d}")
    ).agg(
        *named_exprs(
            n_messages="count(*)",
            n_problems="sum(size(problems))",
            json=f"""'{{"messages":[' || {messages_sql} || ']}}'""",
        )
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Add ``chat`` (a non-null conversation key) and ``place`` (a sort key within it), and deduplicate on both."""
    call_sql = "struct(call.id, call.name, call.arguments, nvl(call.depends_on, array()) AS depends_on, written)"
    projected = messages.select(
        *"conv_id turn role text".split(),
        *named_exprs(
            chat="nvl('=' || string(conv_id), '')",
            call_id="string(tool_call_id)",
            calls=f"transform(array_compact(tool_calls), (call, written) -> {call_sql})",
        ),
    )
    hash_sql = "xxhash64(to_json(struct(role, text, call_id, calls)))"
    keyed = projected.withColumn(
        "place", F.expr(f"struct(turn IS NULL AS unknown, turn, {hash_sql} AS content)")
    )
    return deduplicate(keyed, _MESSAGE_KEY, "turn").withColumn(
        "call_id", F.expr("if(role = 'tool', call_id, NULL)")
    )


def _compute_message_positions(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Each message's ``position``, and whether it ``is_stray``, a result without a call. No text is read for this."""
    keys = messages.select(*_MESSAGE_KEY, "role", "call_id")
    with_sort_keys = lookup_join(
        keys, links, _CALL_KEY, spread_by="place", how="left", matches="n_results"
    ).select(
        *_MESSAGE_KEY,
        *named_exprs(anchor="nvl(first.place, place)", step="nvl(first.step, -1)"),
        *named_exprs(is_stray="role = 'tool' AND first IS NULL"),
    )
    numbered = add_running_columns(
        with_sort_keys,
        ["chat"],
        ["anchor", "step", "place"],
        totals={"number": F.lit(1)},
    )
    return numbered.select(
        *_MESSAGE_KEY, "is_stray", *named_exprs(position="number - 1")
    )


def _validate_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call with its ``step`` in the message, its ``json`` and any problems found before linking."""
    calls = messages.selectExpr(
        "chat", "place", f"posexplode({_TOPOLOGICAL_SORT_SQL}) AS (step, ordered)"
    )
    calls = calls.selectExpr(
        "chat", "place", "step", "ordered.in_cycle", "ordered.call.*"
    )
    schemas = materialize(
        tools.groupBy("name").agg(
            *named_exprs(parameters="nvl(min(parameters), 'true')")
        ),
        "tools",
    )
    parsed = lookup_join(
        calls, schemas, ["name"], spread_by="place", how="left"
    ).withColumns(
        {
            "value": parse_strict_json(F.nvl("arguments", F.lit("{}"))),
            "schema": F.parse_json("parameters"),
        }
    )
    flags = _collect_flags(
        {
            "unknown tool": "parameters IS NULL",
            "malformed arguments": "value IS NULL",
            "dependency cycle": "in_cycle",
        }
    )
    can_validate = F.expr("value IS NOT NULL AND schema IS NOT NULL")
    violations = F.when(
        can_validate, find_schema_violations(F.col("value"), F.col("schema"))
    ).otherwise(F.array())
    fields = named_exprs(
        arguments="nvl(value, cast(arguments AS variant))",
        depends_on="nullif(sort_array(array_distinct(array_compact(depends_on))), array())",
        id="id",
        name="name",
    )
    return parsed.select(
        *"chat place step depends_on".split(),
        F.col("id").alias("call_id"),
        to_canonical_json(F.struct(*fields)).alias("json"),
        F.concat(flags, violations).alias("problems"),
    )


def _aggregate_calls_by_message(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate each message's calls into a JSON array and collect their problems, including those found by linking."""
    dependencies = calls.selectExpr(
        "chat", "place", "step", "explode(array_compact(depends_on)) AS call_id"
    )
    unmet_deps = (
        lookup_join(dependencies, links, _CALL_KEY, spread_by="place", how="left")
        .filter("first IS NULL OR first.place > place")
        .groupBy(*_MESSAGE_KEY)
        .agg(*named_exprs(unmet_steps="collect_set(step)"))
    )
    linked = lookup_join(calls, links, _CALL_KEY, spread_by="place", how="left").join(
        unmet_deps, _MESSAGE_KEY, "left"
    )
    is_first = "first.place = place AND first.step = step"
    flags = _collect_flags(
        {
            "repeated id": f"NOT ({is_first})",
            "no result": f"first IS NULL OR {is_first} AND n_results = 0",
            "several results": f"{is_first} AND n_results > 1",
            "unmet dependency": "array_contains(unmet_steps, step)",
        }
    )
    prefixed_problems = F.transform(
        F.concat("problems", flags),
        lambda problem: F.concat_ws(": ", "call_id", problem),
    )
    return (
        linked.groupBy(*_MESSAGE_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("step", "json", prefixed_problems.alias("problems"))
                )
            ).alias("calls")
        )
        .select(
            *_MESSAGE_KEY,
            *named_exprs(
                calls_json="'[' || array_join(calls.json, ',') || ']'",
                call_problems="flatten(calls.problems)",
            ),
        )
    )


def _collect_flags(conditions: dict[str, str]) -> Column:
    return F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in conditions.items())
        )
    )
