"""Chats with tool calls as training lines: calls linked to results, ordered and checked.

Calls and results of a conversation meet in a hash join on the call's id. A chat
may use an id again: a result then belongs to the last call of that id up to its
own turn, and results of one turn are dealt to the calls of one turn in order. A
call may use the result of another, by the string ``$result:ID`` in its
arguments; levels put every call behind those it uses. Arguments are checked against the
tools' declared parameters. Every event becomes one line of canonical JSON: keys
in alphabetical order, no spaces. A conversation stays a set of rows, so its
length has no limit.

Linking works on ids and turns alone. An event is known by a digest, under which
its line, with the text, is shuffled once to meet what was found out about it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.columns import written

#: How Spark names the types of JSON values, by their names in tool declarations.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
              "array": "ARRAY.*", "object": "OBJECT.*"}
Tools = dict[str, dict[str, tuple[str, bool]]]


_PLAIN = "array<string>"


def _digest(*columns: str) -> list[Column]:
    """128 bits that stand for the columns' values; never null."""
    return [F.xxhash64(F.lit(half), *columns).alias(name) for half, name in enumerate(("_left", "_right"))]


def argument_errors(tools: Tools) -> Column:
    """What is wrong with the call in columns ``name``, ``raw`` and ``arguments``; an empty list if nothing."""
    errors = F.array(F.lit("unknown tool"))
    for name, parameters in tools.items():
        found = []
        for parameter, (kind, required) in parameters.items():
            given = F.schema_of_variant(F.try_variant_get("arguments", f"$.{parameter}", "variant"))
            absent = F.lit(f"{parameter}: missing") if required else F.lit(None)
            found.append(F.when(given.isNull() | (given == "VOID"), absent).when(
                ~given.rlike(f"^({JSON_TYPES[kind]})$"), F.lit(f"{parameter}: not {kind}")))
        extra = F.transform(F.array_except(F.json_object_keys("raw"), F.array(*map(F.lit, parameters)).cast("array<string>")),
                            lambda key: F.concat(key, F.lit(": unexpected")))
        errors = F.when(F.col("name") == name, F.concat(F.array_compact(F.array(*found).cast("array<string>")),
                                                        F.coalesce(extra, F.array().cast("array<string>")))).otherwise(errors)
    is_object = F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False))
    return F.when(is_object, errors).otherwise(F.array(F.lit("arguments: not a JSON object")))


def _place(turn: str, is_call: Column) -> Column:
    """Where an event stands in its conversation; never null. Without turn, calls come first and others last."""
    return F.struct(F.when(F.col(turn).isNotNull(), 1).when(is_call, 0).otherwise(2).alias("part"), F.col(turn).alias("turn"))


def with_use(events: DataFrame) -> DataFrame:
    """Adds ``use``, the place in time of the call that each event belongs to.

    ``events`` has ``conv_id``, ``call_id``, ``turn`` and ``is_call``. A call
    belongs to its own turn, another event to the last call of its id up to its
    turn, or the first if there is none before it. ``use`` is null if the
    conversation has no call of that id.
    """
    own = Window.partitionBy("conv_id", "call_id")
    called = F.when(F.col("is_call"), F.col("at"))
    return events.withColumn("at", _place("turn", F.col("is_call"))).withColumn("use", F.coalesce(
        F.max(called).over(own.orderBy("at")), F.min(called).over(own))).drop("at")


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``use`` and ``level`` of every call that can be placed.

    Level 0 uses no other call of its conversation, and each further one only
    calls of lower levels. Calls that use each other in a circle get no row.
    Column ``needs`` of ``calls`` lists the ids of the calls that each uses.
    """
    keys = ["conv_id", "call_id", "use"]
    own = calls.select("conv_id", "call_id", "turn", F.lit(True).alias("is_call"), F.lit(None).cast("string").alias("user"))
    needs = calls.select("conv_id", F.explode("needs").alias("needed"),
                         "turn", F.lit(False), "call_id").toDF(*own.columns)
    nodes = calls.select("conv_id", "call_id", _place("turn", F.lit(True)).alias("use")).distinct()
    waiting = written(with_use(own.union(needs)).where("not is_call and use is not null").select(
        "conv_id", F.col("user").alias("call_id"), _place("turn", F.lit(True)).alias("use"),
        F.col("call_id").alias("needed"), F.col("use").alias("needed_use")).distinct())
    placed = nodes.join(waiting, keys, "left_anti").withColumn("level", F.lit(0))
    done, level = placed, 0
    while not waiting.isEmpty():
        level += 1
        left = written(waiting.join(placed.select("conv_id", F.col("call_id").alias("needed"), F.col("use").alias("needed_use")),
                                    ["conv_id", "needed", "needed_use"], "left_anti"))
        placed = written(waiting.select(keys).distinct().join(left, keys, "left_anti").withColumn("level", F.lit(level)))
        if placed.isEmpty():
            break
        done, waiting = done.unionByName(placed), left
    return done


def _events(messages: DataFrame) -> DataFrame:
    """A row per message (``step`` 0), call (1) and result (2), with its text or arguments in ``raw``."""
    kinds = "array<struct<step:int,call_id:string,name:string,raw:string>>"
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    own = F.struct(F.when(is_result, 2).otherwise(0), F.when(is_result, F.col("call_id")), "role", F.coalesce("text", F.lit("")))
    calls = F.transform("calls", lambda c: F.struct(F.lit(1), c["id"], c["name"], c["arguments"]))
    events = F.concat(F.array(own).cast(kinds), F.coalesce(calls.cast(kinds), F.array().cast(kinds)))
    return messages.select("conv_id", "turn", F.inline(events)).select(
        "*", *_digest("conv_id", "turn", "step", "call_id", "name", "raw"))


def _links(events: DataFrame) -> DataFrame:
    """What linking finds out about each call and result that has an id.

    Columns: the event's digest, ``level``, ``own_turn`` (that of the call, for a
    result) and ``problems``.
    """
    half = ["_left", "_right"]
    # A struct is never null, so that a missing conversation id is one like any other.
    known = written(events.where("step > 0 and call_id is not null").select(
        F.struct("conv_id").alias("conv_id"), "turn", "call_id", (F.col("step") == 1).alias("is_call"), *half,
        F.when(F.col("step") == 1, F.regexp_extract_all("raw", F.lit(r"\$result:([^\"\s]+)"), 1)).alias("needs")).distinct())
    calls = known.where("is_call")
    levels = call_levels(calls.select("conv_id", "turn", "call_id", "needs"))
    # Calls of one id and turn are numbered, and results dealt to them in order; the last call takes what is left.
    same = Window.partitionBy("conv_id", "call_id", "use")
    asking = calls.withColumn("use", _place("turn", F.lit(True))).select(
        "conv_id", "call_id", "use", "turn", F.row_number().over(same.orderBy(*half)).alias("nth"), F.struct(*half).alias("asked"))
    answering = (with_use(known.drop("needs")).withColumn("n", F.count_if("is_call").over(same))
                 .withColumn("nth", F.row_number().over(same.orderBy("is_call", _place("turn", F.lit(False)), *half)))
                 .where("not is_call")
                 .select("conv_id", "call_id", "use", F.least("nth", F.col("n").cast("int")).alias("nth"),
                         F.col("turn").alias("result_turn"), F.struct(*half).alias("answered")))
    linked = (asking.join(levels, ["conv_id", "call_id", "use"], "left")
              .join(answering.hint("shuffle_hash"), ["conv_id", "call_id", "use", "nth"], "full"))
    of_calls = linked.where("asked is not null").select("asked.*", "level", F.col("turn").alias("own_turn"), _problems(
        (F.col("answered").isNull(), "no result"), (F.col("level").isNull(), "circular use")).alias("problems"))
    of_results = linked.where("answered is not null").select(
        "answered.*", "level", F.when(F.col("asked").isNotNull(), F.col("turn")).otherwise(F.col("result_turn")).alias("own_turn"),
        _problems((F.col("asked").isNull(), "no call")).alias("problems"))
    # A call with several results is found once for each.
    return of_calls.distinct().unionByName(of_results)


def _problems(*checks: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*(F.when(check, F.lit(text)) for check, text in checks)))


def link_tool_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """One row per event of every conversation, with its line of JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (an
    array of ``id``, ``name`` and ``arguments``, the latter JSON text) and
    ``call_id``, the call that a message of role ``tool`` answers. ``tools``
    declares each tool's parameters as (type, required).

    Columns: ``conv_id``, ``turn`` (that of the call, for a result), ``level``,
    ``step`` (0 message, 1 call, 2 result), ``call_id``, ``errors`` and
    ``json``. Sorted by ``turn``, ``level``, ``step`` and ``call_id`` the
    events of a turn stand in an order in which each follows what it needs.
    Errors name wrong arguments, a call without id or result, a result without
    call and calls in a circle. Arguments that are not JSON are written as a
    string. Null texts are empty, and what a table repeats is read once. An empty
    table gives no rows.
    """
    events = _events(messages)
    half = ["_left", "_right"]
    raw = F.col("raw")
    parsed = F.coalesce("arguments", raw.cast("variant"))
    said = F.to_json(F.struct(raw.alias("content"), F.col("name").alias("role")))
    asked = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name"))
    answered = F.to_json(F.struct("call_id", raw.alias("content"), F.lit("tool").alias("role")))
    is_call = F.col("step") == 1
    lines = (events.withColumn("arguments", F.when(is_call, F.try_parse_json("raw"))).select(
        *half, "conv_id", "turn", "step", "call_id",
        F.when(is_call, argument_errors(tools)).otherwise(F.array().cast(_PLAIN)).alias("found"),
        F.when(is_call, asked).when(F.col("step") == 0, said).otherwise(answered).alias("json")).dropDuplicates(half))
    unlinked = _problems((is_call & F.col("call_id").isNull(), "no id"),
                         ((F.col("step") == 2) & F.col("call_id").isNull(), "no call"))
    linked = F.col("problems").isNotNull()
    return lines.join(_links(events), half, "left").select(
        "conv_id", F.when(linked, F.col("own_turn")).otherwise(F.col("turn")).alias("turn"),
        F.when(linked, F.col("level")).when(F.col("step") < 2, 0).alias("level"), "step", "call_id",
        F.concat("found", F.coalesce("problems", unlinked)).alias("errors"), "json")
