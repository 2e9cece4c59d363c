"""Linking the tool calls of chat transcripts with their results.

An assistant's turn may hold {"tool_calls": [{"id", "name", "arguments"}]}, and
a tool's turn {"tool_call_id", "content"}.  An argument of the form
{"$result": "<id>"} stands for the result of another call, which then comes first.
"""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.common import saved

_CALLS = "array<struct<id: string, name: string, arguments: string>>"
#: Turns without a number come last; ids that are never called have this one.
_LAST, _NEVER = 2**62, -(2**62)
_REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value: Any) -> str:
    """JSON with sorted keys, no blanks, and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def problem(value: Any, schema: dict[str, Any], where: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema (type, enum, required, properties, items, additionalProperties)."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{where}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where}: not an allowed value"
    if isinstance(value, list) and "items" in schema:
        return next((x for k, item in enumerate(value) if (x := problem(item, schema["items"], f"{where}[{k}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in sorted({*schema.get("required", ())} - {*value}):
            return f"{where}: {name} is missing"
        for name in sorted(value):
            if name in known:
                if found := problem(value[name], known[name], f"{where}.{name}"):
                    return found
            elif schema.get("additionalProperties") is False:
                return f"{where}: {name} is unknown"
    return None


def _with_since(mentions: DataFrame, calls: DataFrame) -> DataFrame:
    """Each mention of a call_id with the turn of the latest call of that id up to ``at``; if there is none, of its first call."""
    of_id = Window.partitionBy("conv_id", "call_id")
    called = calls.select("conv_id", "call_id", "at", F.col("at").alias("called")).distinct()
    return (mentions.unionByName(called, allowMissingColumns=True)
            .withColumn("since", F.coalesce(F.max("called").over(of_id.orderBy("at")), F.min("called").over(of_id), F.lit(_NEVER)))
            .where("called is null").drop("called"))


def link_tool_calls(turns: DataFrame, schemas: dict[str, dict[str, Any]]) -> DataFrame:
    """One row per call, and per result without a call, of conv_id, turn, role and text.

    Returns conv_id, call_id, level, turn, status, problem and message.
    Sorting a conversation by level and turn puts every call after those
    whose results it needs; calls that need a missing call or each other have
    no level.  ``status`` is linked, no_result or no_call.  ``problem`` says
    what is wrong with the arguments by the tool's schema, if anything.
    ``message`` is the call with its result as canonical JSON.

    Turns that are no such JSON, and calls or results without an id, are
    ignored; exact copies within a turn count once.  Calls may use an id
    again: results and references then mean its latest call so far.  Calls
    that share an id within one turn take its results in the order of their
    texts; a result that is left over has no call.  Each pass settles one
    more level, so there are as many passes as the longest chain of
    references has calls.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    turns = turns.withColumn("at", F.coalesce("turn", F.lit(_LAST)))
    same_turn = Window.partitionBy("conv_id", "call_id", "since")
    calls = (turns.where("role = 'assistant'")
             .select("conv_id", "turn", "at", F.explode(F.from_json(F.get_json_object("text", "$.tool_calls"), _CALLS)).alias("found"))
             .select("conv_id", "turn", "at", F.col("found.id").alias("call_id"), "found.name", "found.arguments")
             .where("call_id is not null").distinct().withColumn("since", F.col("at"))
             .withColumn("key", F.struct("call_id", "since", F.row_number().over(same_turn.orderBy("name", "arguments")).alias("n"))))
    results = (turns.where("role = 'tool'")
               .select("conv_id", "turn", "at", F.get_json_object("text", "$.tool_call_id").alias("call_id"), F.get_json_object("text", "$.content").alias("found"))
               .where("call_id is not null").distinct())
    results = (_with_since(results, calls)
               .withColumn("key", F.struct("call_id", "since", F.row_number().over(same_turn.orderBy("at", "found")).alias("n"))))

    @F.pandas_udf("problem string, message string")
    def checked(call_id: pd.Series, name: pd.Series, arguments: pd.Series, result: pd.Series) -> pd.DataFrame:
        rows = []
        for one, tool, given, answer in zip(call_id, name, arguments, result):
            wrong = None
            try:
                given = json.loads(given) if given is not None else {}
            except ValueError:
                wrong = "arguments: not JSON"
            if tool is not None:
                wrong = wrong or (problem(given, schemas[tool]) if tool in schemas else "name: unknown tool")
            rows.append((wrong, canonical({"id": one, "name": tool, "arguments": given, "result": answer})))
        return pd.DataFrame(rows, columns=["problem", "message"])

    same = F.col("c.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("c.key") == F.col("r.key"))
    linked = saved(
        calls.alias("c").join(results.alias("r"), same, "full")
        .select(F.coalesce("c.conv_id", "r.conv_id").alias("conv_id"), F.coalesce("c.call_id", "r.call_id").alias("call_id"),
                F.coalesce("c.key", "r.key").alias("key"), F.when(F.col("c.key").isNull(), F.col("r.turn")).otherwise(F.col("c.turn")).alias("turn"),
                F.coalesce("c.at", "r.at").alias("at"), "name", "arguments", F.col("r.found").alias("result"),
                F.when(F.col("c.call_id").isNull(), "no_call").when(F.col("r.call_id").isNull(), "no_result").otherwise("linked").alias("status"))
        .withColumn("needs", F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(_REFERENCE)))))

    # A call that names its own id means the call before it.
    needs = (linked.select("conv_id", "key", "at", F.explode("needs").alias("call_id"))
             .withColumn("at", F.col("at") - (F.col("call_id") == F.col("key.call_id")).cast("long")))
    needs = saved(_with_since(needs, calls).select("conv_id", "key", F.struct("call_id", "since", F.lit(1).alias("n")).alias("needed")))
    levels = saved(linked.select("conv_id", "key", F.when(F.size("needs") == 0, 0).alias("level")))
    while True:
        before = levels.select(F.col("conv_id").alias("in_conv"), F.col("key").alias("needed"), F.col("level").alias("needed_level"))
        ready = (needs.join(before, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (needs["needed"] == before["needed"]), "left")
                 .groupBy(needs["conv_id"].alias("of_conv"), needs["key"].alias("of_call"))
                 .agg((F.max("needed_level") + 1).alias("next"), F.bool_and(F.col("needed_level").isNotNull()).alias("settled")).where("settled"))
        new = saved(levels.where("level is null").join(ready, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("key") == F.col("of_call")))
                    .select("conv_id", "key", F.col("next").alias("new_level")))
        if new.isEmpty():
            break
        new = new.withColumnsRenamed({"conv_id": "of_conv", "key": "of_call"})
        levels = saved(levels.join(new, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("key") == F.col("of_call")), "left")
                       .select("conv_id", "key", F.coalesce("level", "new_level").alias("level")))

    levels = levels.withColumnsRenamed({"conv_id": "of_conv", "key": "of_call"})
    return (linked.join(levels, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("key") == F.col("of_call")))
            .withColumn("checked", checked("call_id", "name", "arguments", "result"))
            .select("conv_id", "call_id", "level", "turn", "status", "checked.problem", "checked.message"))
