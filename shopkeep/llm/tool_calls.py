"""Formatting tool calls of conversations for training.

Calls are linked with their results by a hash join on conversation and call id, put in an order in
which no call precedes one whose result it needs, checked against the tools' schemas,
and written as canonical JSON: keys sorted, no white space, numbers in one form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.tables import written

# JSON type names, and how Spark names the types of values that it finds in JSON.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "boolean": "BOOLEAN",
    "object": "OBJECT.*", "array": "ARRAY.*", "null": "VOID",
}


def call_order(calls: DataFrame) -> DataFrame:
    """Place of each call: ``conv_id``, ``call_id``, ``after_turn``, ``depth`` and ``cyclic``.

    ``depth`` is the number of calls that must come before it, ``after_turn`` the latest turn of
    these and itself; sorting by both is a topological order that departs from the turns only
    where it must.  Each round doubles the distance looked back, so a chain of n calls takes
    about log2(n) joins.  Calls that wait for each other are ``cyclic``.  A need that names no
    call of the conversation is ignored.
    """
    ids = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("turn"), F.min("needs").alias("needs"))
    known = ids.select("conv_id", F.col("call_id").alias("needs"))
    found = ids.join(known.withColumn("there", F.lit(True)), ["conv_id", "needs"], "left")
    state = written(found.select(
        "conv_id", "call_id", F.col("turn").alias("after_turn"), F.when(F.col("there"), F.col("needs")).alias("back"),
        F.when(F.col("there"), 1).otherwise(0).cast("long").alias("depth")))
    most = state.count()
    reach = 1
    while reach <= most and not state.where("back is not null").isEmpty():
        earlier = state.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"),
                               F.col("after_turn").alias("their_turn"), F.col("depth").alias("their_depth"))
        waiting = state.where("back is not null").join(earlier, ["conv_id", "back"]).select(
            "conv_id", "call_id", F.greatest("after_turn", "their_turn").alias("after_turn"), F.col("further").alias("back"),
            (F.col("depth") + F.col("their_depth")).alias("depth"))
        state = written(state.where("back is null").unionByName(waiting))
        reach *= 2
    return state.withColumn("cyclic", F.col("back").isNotNull()).drop("back")


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the JSON object ``arguments`` under ``parameters``, an array of (name, type, required)."""
    given = F.try_parse_json(arguments).try_cast("map<string,variant>")
    types = F.transform_values(given, lambda _, value: F.schema_of_variant(value))
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    problems = F.transform(parameters, lambda p: (
        F.when(~F.map_contains_key(types, p["name"]), F.when(p["required"], F.concat(F.lit("missing "), p["name"])))
        .when(~F.coalesce(F.regexp(types[p["name"]], F.concat(F.lit("^("), pattern[p["type"]], F.lit(")$"))), F.lit(False)),
              F.concat(p["name"], F.lit(" is not "), p["type"]))))
    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_sort(F.array_except(F.map_keys(types), names)), lambda n: F.concat(F.lit("unknown "), n))
    return F.when(types.isNull(), F.array(F.lit("not a JSON object"))).otherwise(F.array_compact(F.concat(problems, unknown)))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One formatted row for each tool call, and one for each result without a call.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON), needs (call_id of the call whose
    result it uses, or null).  ``results``: conv_id, turn, call_id, content.  ``schemas``:
    tool, parameters (array of name, type, required); one row a tool.

    Returns conv_id, call_id, ``after_turn`` and ``depth`` (sort a conversation by these, then
    call_id), ``status``, ``errors`` and ``json``.  Status is the first that fits: no_call (a result whose call
    is missing), cyclic, unknown_tool, bad_arguments, no_result, ok.  A repeated call or result
    counts once, the one of the first turn.  Rows with a null conv_id or call_id link to nothing.
    Arguments that are no JSON are kept as a string.
    """
    key = ["conv_id", "call_id"]
    first = lambda df, *columns: df.groupBy(*key).agg(F.min(F.struct("turn", *columns)).alias("first"))
    once = first(calls.where("call_id is not null and conv_id is not null"), "tool", "arguments", "needs").select(*key, "first.*")
    alone = calls.where("call_id is null or conv_id is null").select(*key, "turn", "tool", "arguments", "needs")
    answers = first(results, "content").select(*key, F.col("first.turn").alias("result_turn"), F.col("first.content").alias("content"))
    order = call_order(once)
    linked = (
        once.join(order, key).unionByName(alone.selectExpr(*alone.columns, "turn as after_turn", "0L as depth", "false as cyclic"))
        .join(answers, key, "left")
        .join(schemas.select("tool", "parameters"), "tool", "left")
        .withColumn("errors", F.coalesce(argument_errors(F.col("arguments"), F.col("parameters")), F.array().cast("array<string>")))
        .withColumn("status", F.when(F.col("cyclic"), "cyclic").when(F.col("parameters").isNull(), "unknown_tool")
                    .when(F.size("errors") > 0, "bad_arguments").when(F.col("result_turn").isNull(), "no_result").otherwise("ok"))
    )
    lost = answers.join(once.select(*key), key, "left_anti").select(
        *key, F.col("result_turn").alias("after_turn"), F.lit(0).cast("long").alias("depth"), F.lit("no_call").alias("status"),
        F.array().cast("array<string>").alias("errors"), F.lit(None).cast("string").alias("tool"),
        F.lit(None).cast("string").alias("arguments"), "content")
    rows = linked.select(*lost.columns).unionByName(lost)
    # Fields in alphabetical order; values of the arguments are canonical as they come from a variant.
    canonical = F.coalesce(F.try_parse_json("arguments"), F.try_parse_json(F.to_json(F.struct("arguments"))))
    message = F.struct(canonical.alias("arguments"), F.col("call_id").alias("id"), F.col("content").alias("result"), F.col("tool"))
    return rows.select(*key, "after_turn", "depth", "status", "errors", F.to_json(message).alias("json"))
