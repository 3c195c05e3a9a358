"""Format chat logs as canonical JSON, with each tool call validated and followed by its result.

The log has one row per message: ``conv_id``, ``turn``, ``role``, ``text`` and, where tools are used,
``tool_calls`` (see ``CALLS_TYPE``) on the calling message and ``tool_call_id`` on the result message.
An exchange is a message plus the results of its calls. Linking, ordering and validation never collect more than
one exchange into a row, so conversations can be of any length.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from daybook.llm.frames import text_of, with_computed_columns
from daybook.llm.json_values import canonical, check_schema, parse, find_violations
from daybook.operators.joins import join_salted
from daybook.scratch import stage

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
TURNS_PER_PART = 1024

_LAST_TURN = 2**63 - 1
_WITHOUT_NULLS = {"ignoreNullFields": "true"}
_EXCHANGE_SCHEMA = "messages string, n_messages bigint, n_calls bigint, n_linked bigint, problems array<string>"


def link_tool_calls(chat_log: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per exchange, with ``conv_id``, the sort key ``place``, ``messages``, counts and ``problems``.

    ``schemas`` maps each tool to the JSON Schema of its arguments. Calls and results are joined on conversation
    and call id, regardless of their position in the log. A message's calls are topologically sorted by
    ``depends_on`` and otherwise keep their input order; their results follow the message in the same order.

    Invalid messages are flagged in ``problems``, never dropped. Calls can have ``unknown_tool``,
    ``malformed_arguments`` (kept as a string), ``invalid_arguments``, ``missing_id``, ``duplicate_id``,
    ``missing_result``, ``dependency_cycle`` and ``unmet_dependency`` (on a call that is missing or in a later
    message). Results can have ``orphan_result`` or ``duplicate_result``, and then stay at their own turn. Messages
    can also have ``missing_role``. If an id is reused, the first call is matched to the first result.

    Rows are deduplicated. Messages with the same turn are ordered by content hash, and null turns sort last. Rows
    with a null ``conv_id`` form one conversation. Null and empty texts are preserved as they are. Other columns
    are ignored, and an empty log returns no rows.
    """
    return _build_exchanges(chat_log, schemas).distinct()


def format_conversations(
    chat_log: DataFrame,
    schemas: Mapping[str, Mapping],
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation, with ``chat_json``, summed exchange counts, ``problems`` and ``valid``.

    See ``link_tool_calls`` for the rules. To bound row size, a conversation starts a new ``part`` every
    ``turns_per_part`` turns; messages with a null turn go at the end of part 0. If tied turns give a part more
    rows than that, it is split across several output rows, identified by ``piece``.
    """

    def key(turn: Column) -> Column:
        part = coalesce(
            call_function("div", nullif(turn, lit(_LAST_TURN)), lit(turns_per_part)),
            lit(0),
        )
        return struct("conv_id", part.alias("part")).alias("key")

    exchanges = _build_exchanges(chat_log, schemas).select("*", key(col("place.turn")))
    skewed = chat_log.groupBy(key(col("turn").cast("bigint"))).agg(
        ceil(count("*") / turns_per_part).alias("pieces")
    )
    skewed = skewed.filter("pieces > 1")
    piece = lit(0).cast("bigint")
    if not skewed.isEmpty():
        exchanges = join_salted(
            stage(exchanges).withColumn("salt", xxhash64("place")),
            skewed,
            ["key"],
            "salt",
        )
        piece = coalesce(pmod("salt", "pieces"), piece)

    counts = ("n_messages", "n_calls", "n_linked")
    sorted_exchanges = sort_array(
        collect_set(struct("place", "messages", "problems", *counts))
    )
    parts = exchanges.groupBy("key", piece.alias("piece")).agg(
        sorted_exchanges.alias("exchanges")
    )
    problems = flatten("exchanges.problems")
    return parts.select(
        "key.*",
        "piece",
        concat(
            lit('{"messages":['), array_join("exchanges.messages", ","), lit("]}")
        ).alias("chat_json"),
        *(
            aggregate(
                f"exchanges.{name}", lit(0).cast("bigint"), lambda a, b: a + b
            ).alias(name)
            for name in counts
        ),
        problems.alias("problems"),
        (size(problems) == 0).alias("valid"),
    )


def _build_exchanges(chat_log: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Build and render exchanges. Messages without tool calls or results skip the shuffle and are not deduplicated."""
    schemas = parse(json.dumps(schemas))
    for schema in schemas.values():
        check_schema(schema)

    def render_batch(payloads: pa.Array) -> Iterable[tuple]:
        return zip(
            *(_render(json.loads(payload), schemas) for payload in payloads.to_pylist())
        )

    messages = _select_messages(chat_log)
    is_plain = isnull("message.tool_calls") & isnull("message.tool_call_id")
    plain = messages.filter(is_plain).select(
        "conv_id", "place", array("message").alias("messages")
    )
    combined = plain.unionByName(
        _join_tool_results(stage(messages.filter(~is_plain).distinct())),
        allowMissingColumns=True,
    )
    serialized = combined.select(
        "conv_id", "place", to_json(struct("*"), _WITHOUT_NULLS).alias("parts")
    )
    return with_computed_columns(
        serialized, [text_of("parts")], _EXCHANGE_SCHEMA, render_batch
    ).drop("parts")


def _select_messages(df: DataFrame) -> DataFrame:
    df = df.withColumns(
        {
            name: lit(None)
            for name in ("tool_calls", "tool_call_id")
            if name not in df.columns
        }
    )
    column_types = {
        "role": "string",
        "text": "string",
        "tool_calls": CALLS_TYPE,
        "tool_call_id": "string",
    }
    message = struct(
        *(col(name).cast(dtype).alias(name) for name, dtype in column_types.items())
    )
    turn = coalesce(col("turn").cast("bigint"), lit(_LAST_TURN))
    sort_key = struct(turn.alias("turn"), xxhash64(to_json(message)).alias("digest"))
    return df.select("conv_id", sort_key.alias("place"), message.alias("message"))


def _join_tool_results(messages: DataFrame) -> DataFrame:
    """Collect each exchange's ``messages`` (exactly one), ``results`` and ``mentions`` (first call position per id)."""
    is_result = isnotnull("message.tool_call_id")
    results = messages.filter(is_result).withColumn("id", col("message.tool_call_id"))
    callers = messages.filter(~is_result)
    call_ids = array_compact("message.tool_calls.id")

    # Aggregate both sides of the hash join to one row per join key, even if the log reuses an id.
    calls = (
        callers.withColumn("id", explode(call_ids))
        .groupBy(_call_join_key())
        .agg(F.min("place").alias("called_at"))
    )
    first_results = results.groupBy(_call_join_key()).agg(
        F.min("place").alias("answered_at")
    )
    links = stage(calls.join(first_results.hint("shuffle_hash"), "call", "left"))

    external_dependency_ids = array_except(
        flatten(array_compact("message.tool_calls.depends_on")), call_ids
    )
    dependencies = callers.select(
        "conv_id", "place", explode(external_dependency_ids).alias("id")
    )
    references = results.unionByName(dependencies, allowMissingColumns=True)
    references = join_salted(
        references.select("*", _call_join_key(), "place.digest"),
        links,
        ["call"],
        "digest",
    )
    is_linked = col("answered_at").eqNullSafe(col("place"))
    call_ref = struct("call.id", "called_at")
    parts = [
        callers,
        links.select(
            "call.conv_id", col("called_at").alias("place"), call_ref.alias("mention")
        ),
        references.select(
            "conv_id",
            when(is_linked, col("called_at")).otherwise(col("place")).alias("place"),
            when(is_linked, col("message")).alias("result"),
            when(~is_linked, col("message")).alias("message"),
            when(~is_linked, call_ref).alias("mention"),
        ),
    ]
    by_exchange = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), parts
    ).groupBy("conv_id", "place")
    return by_exchange.agg(
        *(
            collect_list(name).alias(f"{name}s")
            for name in ("message", "result", "mention")
        )
    )


def _call_join_key() -> Column:
    """Return the join key as a struct, so that it matches even when ``conv_id`` is null."""
    return struct("conv_id", "id").alias("call")


def _render(
    exchange: dict, schemas: Mapping[str, Mapping]
) -> tuple[str, int, int, int, list[str]]:
    (message,) = exchange["messages"]
    position = tuple(exchange["place"].values())
    results = {result["tool_call_id"]: result for result in exchange.get("results", ())}
    call_refs = (ref for ref in exchange.get("mentions", ()) if "called_at" in ref)
    called_at = {ref["id"]: tuple(ref["called_at"].values()) for ref in call_refs}

    problems = [] if "role" in message else ["missing_role"]
    if "tool_call_id" in message or message.get("role") == "tool":
        result_id = message.get("tool_call_id")
        problems.append(
            _format_problem(
                "duplicate_result" if result_id in called_at else "orphan_result",
                result_id,
            )
        )

    calls = [call or {} for call in message.get("tool_calls", [])]
    index_by_id = {}
    for index, call in enumerate(calls):
        if called_at.get(call.get("id")) == position:
            index_by_id.setdefault(call["id"], index)
    dependencies = [
        {index_by_id[dep] for dep in call.get("depends_on", ()) if dep in index_by_id}
        for call in calls
    ]
    order = _topological_sort(dependencies)
    blocked = sorted(set(range(len(calls))).difference(order))
    problems += [
        _format_problem("dependency_cycle", calls[index].get("id")) for index in blocked
    ]

    rendered_calls, responses = [], []
    for index in order + blocked:
        call, call_id = calls[index], calls[index].get("id")
        arguments, errors = _validate_arguments(call, schemas)
        if any(
            dep not in called_at or called_at[dep] > position
            for dep in call.get("depends_on", ())
        ):
            errors.append("unmet_dependency")
        if index_by_id.get(call_id) != index:
            errors.append("missing_id" if call_id is None else "duplicate_id")
        elif call_id in results:
            responses.append(_as_message(results[call_id]) | {"name": call.get("name")})
        else:
            errors.append("missing_result")
        problems += [_format_problem(error, call_id) for error in errors]
        rendered_calls.append(
            {"id": call_id, "name": call.get("name"), "arguments": arguments}
        )

    rendered = _as_message(message) | (
        {"tool_calls": rendered_calls} if rendered_calls else {}
    )
    return (
        ",".join(map(canonical, [rendered, *responses])),
        1 + len(responses),
        len(calls),
        len(responses),
        problems,
    )


def _as_message(message: dict) -> dict:
    tool_fields = {
        name: message[name]
        for name in ("tool_call_id", "tool_calls")
        if message.get(name, []) != []
    }
    return {"role": message.get("role"), "content": message.get("text")} | tool_fields


def _validate_arguments(
    call: dict, schemas: Mapping[str, Mapping]
) -> tuple[object, list[str]]:
    """Return the parsed arguments and any validation errors. Null or empty arguments parse as an empty object."""
    errors = [] if call.get("name") in schemas else ["unknown_tool"]
    try:
        arguments = parse(call.get("arguments") or "{}")
    except ValueError:
        return call["arguments"], [*errors, "malformed_arguments"]
    violations = find_violations(arguments, schemas.get(call.get("name"), True))
    return arguments, [
        *errors,
        *(f"invalid_arguments ({violation})" for violation in violations),
    ]


def _topological_sort(dependencies: list[set[int]]) -> list[int]:
    """Sort nodes topologically (Kahn, 1962), lowest index first, omitting those in or downstream of a cycle."""
    dependents = defaultdict(list)
    for node, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(node)
    in_degree = [len(deps) for deps in dependencies]
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def _format_problem(code: str, call_id: str | None) -> str:
    return code if call_id is None else f"{code}: {call_id}"
