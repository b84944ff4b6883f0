"""Links tool calls in chats to their results and writes them as canonical JSON."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import workspace

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def _is(value, kind: str) -> bool:
    if kind in ("integer", "number"):
        return isinstance(value, int if kind == "integer" else (int, float)) and not isinstance(value, bool)
    return isinstance(value, _TYPES[kind])


def fault(value, schema: dict, at: str = "arguments") -> str | None:
    """What is wrong with a value by a JSON schema, or None.

    Knows ``type`` (one or a list), ``enum``, ``minimum``, ``maximum``, ``required``,
    ``properties``, ``additionalProperties: false`` and ``items``.
    """
    kind = schema.get("type")
    kinds = kind if isinstance(kind, list) else [kind]
    if kind is not None and not any(_is(value, k) for k in kinds):
        return f"{at} is no {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name, part in sorted(value.items()):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
            if found := fault(part, known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        return next((found for i, part in enumerate(value)
                     if (found := fault(part, schema.get("items", {}), f"{at}[{i}]"))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted names, no spaces and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``(chat, call, level)``: 0 for calls that use no other, else one above the highest they use.

    Calls on a circle, or that use one on it, have no row. Each round settles
    one level for all chats and is checkpointed, so a chat may be of any size.
    """
    done, level = None, 0
    left = calls.select("chat", "call")
    while True:
        waiting = uses.select("chat", "call").distinct()
        ready = left.join(waiting, ["chat", "call"], "left_anti").withColumn("level", F.lit(level)).checkpoint()
        if ready.isEmpty():
            return ready if done is None else done
        done = ready if done is None else done.union(ready)
        left = left.join(ready, ["chat", "call"], "left_anti").checkpoint()
        uses = uses.join(ready.select("chat", F.col("call").alias("used")), ["chat", "used"], "left_anti").checkpoint()
        level += 1


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """All tool calls and all results, linked, with their place in the chat, their state and their JSON.

    ``calls`` has ``chat``, ``call``, ``turn``, ``name``, ``arguments`` (JSON text) and ``uses``
    (identifiers of calls whose results it needs); ``results`` has ``chat``, ``call``, ``content``
    and, if known, ``turn``. ``schemas`` gives each tool's argument schema. Calls and results meet by
    chat and identifier.

    Each result has a row, with its call if there is one, and each call without a result has a row
    too; so a call with several results has several rows, told apart by ``result_turn``.

    Sorting a chat by ``level``, ``turn`` and ``call`` puts each call after those it uses.
    ``state`` is ``ok`` or says what is wrong: no result, an unknown tool, arguments that are no
    JSON, are nested too deeply or don't fit the schema, or a circle of uses (``level`` is then NULL). ``message`` is the
    call with its result in canonical JSON, with unreadable arguments as text.

    Rows that can't be linked have no ``level``, and a state of their own: results of unknown calls
    (``no call``), calls without chat or identifier (``no identifier``), and calls that repeat an
    identifier (``repeated identifier``), of which the one of the earliest turn is linked.
    Uses of unknown calls are ignored.
    """
    workspace(calls.sparkSession)
    calls = calls.select("chat", "call", F.col("turn").cast("int").alias("turn"), "name", "arguments", "uses",
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    first = (calls.where("chat IS NOT NULL AND call IS NOT NULL").groupBy("chat", "call")
             .agg(F.min(F.struct(F.col("turn").isNull().alias("late"), "turn", "name", "arguments", "uses", "row")).alias("c"))
             .select("chat", "call", "c.*").drop("late").checkpoint())
    others = calls.join(first.select("row"), "row", "left_anti").withColumn("unlinked", F.when(
        F.col("chat").isNull() | F.col("call").isNull(), "no identifier").otherwise("repeated identifier"))
    uses = (first.select("chat", "call", F.explode("uses").alias("used"))
            .join(first.select("chat", F.col("call").alias("used")), ["chat", "used"], "left_semi").checkpoint())
    placed = first.drop("uses").join(levels(first, uses), ["chat", "call"], "left")
    turn = F.col("turn").cast("int") if "turn" in results.columns else F.lit(None).cast("int")
    results = results.select("chat", "call", turn.alias("result_turn"), "content", F.lit(True).alias("answered"))
    # Results are on the left, where a join can split the many that one call may have.
    joined = (results.join(placed, ["chat", "call"], "left")
              .withColumn("unlinked", F.when(F.col("row").isNull(), "no call"))
              .unionByName(placed.join(results, ["chat", "call"], "left_anti"), allowMissingColumns=True)
              .unionByName(others.drop("uses"), allowMissingColumns=True).drop("row"))
    kind = calls.schema["chat"].dataType.simpleString()

    def written(batches):
        for batch in batches:
            states, messages = [], []
            for row in batch.to_pylist():
                state = wrong = None
                try:
                    arguments = json.loads(row["arguments"] or "")
                    canonical(arguments).encode()  # half a character escaped as JSON is no text
                    if row["name"] in schemas:
                        wrong = fault(arguments, schemas[row["name"]])
                except ValueError:
                    arguments, state = row["arguments"], "arguments are no JSON"
                except RecursionError:
                    arguments, state = row["arguments"], "arguments are nested too deeply"
                if row["name"] not in schemas:
                    state = "unknown tool"
                state = row["unlinked"] or state or wrong
                if row["level"] is None:
                    state = state or "circle of uses"
                if not row["answered"]:
                    state = state or "no result"
                states.append(state or "ok")
                messages.append(canonical({"id": row["call"], "name": row["name"], "arguments": arguments,
                                           "result": row["content"]}))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("chat", "level", "turn", "call", "name", "result_turn")),
                 pa.array(states, pa.string()), pa.array(messages, pa.string())],
                names=["chat", "level", "turn", "call", "name", "result_turn", "state", "message"])

    return joined.mapInArrow(written, f"chat {kind}, level int, turn int, call string, name string, "
                                      "result_turn int, state string, message string")
