"""Formats conversations with tool calls as canonical JSON.

Calls and their results are linked by a hash join on conversation and call id.  A
result is placed directly behind the message that called, in the order of its
calls, wherever it was stored.  Arguments are checked against the tool's parameter
schema.  JSON is written with sorted keys, without spaces and without null fields.
Everything runs as DataFrame expressions.

Defined results: of calls that share an id the earliest counts; several results of
one call all follow it; a result without a call stays at its own turn and is
counted as unlinked; arguments that aren't a JSON object, and calls of tools that are
unknown or whose schema isn't JSON, are invalid; what isn't JSON is kept as text; null
texts are left out of their message;
repeated rows stay; rows without a conversation form one conversation; other
columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: JSON types by the first word of the name Spark gives a parsed value's type.
JSON_TYPES = {
    "STRING": "string", "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "BOOLEAN": "boolean",
    "ARRAY": "array", "OBJECT": "object", "VOID": "null",
}
#: A value of the arguments and the schema it must obey.
PAIRS = "array<struct<value: variant, schema: variant>>"


def _fields(value: Column) -> Column:
    """The fields of a JSON object, null for any other value."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def _obeys(pair: Column) -> Column:
    """Whether a value has an allowed type, an allowed value and all required fields, whatever these hold."""
    value, schema = pair["value"], pair["schema"]
    names = F.create_map(*(F.lit(x) for item in JSON_TYPES.items() for x in item))
    variant_type = F.schema_of_variant(value)
    # A number without a fraction is an integer, also when written as 2.0.
    kind = F.when(variant_type.endswith(",0)"), "integer").otherwise(
        F.coalesce(F.element_at(names, F.regexp_extract(variant_type, r"^\w+", 0)), F.lit("null")))
    wanted = F.coalesce(F.try_variant_get(schema, "$.type", "array<string>"),
                        F.array(F.try_variant_get(schema, "$.type", "string")))
    typed = F.exists(wanted, lambda t: t.isNull() | (t == kind) | ((t == "number") & (kind == "integer")))
    listed = F.transform(F.try_variant_get(schema, "$.enum", "array<variant>"), _text)
    required = F.try_variant_get(schema, "$.required", "array<string>")
    complete = F.forall(required, lambda name: F.map_contains_key(_fields(value), name))
    return (F.coalesce(F.try_variant_get(schema, "$", "boolean"), F.lit(True)) & typed
            & F.when(listed.isNull(), True).otherwise(F.array_contains(listed, _text(value)))
            & F.coalesce(complete, F.lit(True)))


def _text(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _below(pair: Column) -> Column:
    """The values directly inside a value, with their schemas; those without a schema are left out."""
    schema = pair["schema"]
    properties = F.try_variant_get(schema, "$.properties", "map<string, variant>")
    others = F.try_variant_get(schema, "$.additionalProperties", "variant")
    items = F.try_variant_get(schema, "$.items", "variant")
    fields = F.transform(F.map_entries(_fields(pair["value"])), lambda e: F.struct(
        e["value"].alias("value"), F.coalesce(F.try_element_at(properties, e["key"]), others).alias("schema")))
    elements = F.transform(F.try_variant_get(pair["value"], "$", "array<variant>"), lambda v: F.struct(
        v.alias("value"), items.alias("schema")))
    return F.filter(F.coalesce(fields, elements, F.array().cast(PAIRS)), lambda p: p["schema"].isNotNull())


def _nesting(schemas: DataFrame, column: str) -> int:
    """How deep brackets are nested in the JSON texts of a column: no schema has more levels of values."""
    brackets = F.regexp_replace(column, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\[\]{}]', "")
    state = F.struct(F.lit(0).alias("open"), F.lit(0).alias("most"))

    def step(seen: Column, bracket: Column) -> Column:
        now = seen["open"] + F.when(bracket.isin("{", "["), 1).when(bracket.isin("}", "]"), -1).otherwise(0)
        return F.struct(now.alias("open"), F.greatest(seen["most"], now).alias("most"))

    deepest = F.aggregate(F.split(brackets, ""), state, step, lambda seen: seen["most"])
    return schemas.agg(F.max(deepest)).first()[0] or 0


def check_arguments(calls: DataFrame, levels: int) -> DataFrame:
    """Add ``valid``: whether the JSON object ``parsed`` obeys the JSON schema ``schema``.

    Values are compared with their schemas one level of nesting at a time.  The
    keywords ``type``, ``enum``, ``required``, ``properties``, ``additionalProperties``
    and ``items`` count, at any depth, and so do the schemas ``true`` and ``false``.
    Others allow every value.
    """
    start = F.array(F.struct(F.col("parsed").alias("value"), "schema"))
    is_object = F.schema_of_variant("parsed").startswith("OBJECT") & F.col("schema").isNotNull()
    calls = calls.withColumns({"valid": F.coalesce(is_object, F.lit(False)), "_pairs": start})
    for _ in range(levels):
        calls = calls.withColumns({"valid": F.col("valid") & F.forall("_pairs", _obeys),
                                   "_pairs": F.flatten(F.transform("_pairs", _below))})
    return calls.drop("_pairs")


def link_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message with its place in the conversation and its canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (an array of
    ``id``, ``name`` and ``arguments``, a JSON text) and ``call_id`` on results.
    ``tools`` has ``name`` and ``parameters``, a JSON schema of an object; of tools
    with the same name the first in order counts.  The places ``at``, ``behind`` sort
    a conversation.
    """
    known = tools.groupBy(F.col("name").alias("tool")).agg(F.min("parameters").alias("parameters"))
    levels = _nesting(known, "parameters")
    known = known.select("tool", F.try_parse_json("parameters").alias("schema"))
    rows = messages.select("conv_id", "turn", "role", "text", "calls", "call_id")
    rows = rows.withColumn("message", F.xxhash64("conv_id", "turn", "role", "text", F.to_json("calls"), "call_id"))
    calls = rows.select("conv_id", "turn", "message", F.posexplode("calls").alias("n", "call"))
    calls = calls.join(known, F.col("call.name") == F.col("tool"), "left")
    calls = check_arguments(calls.withColumn("parsed", F.try_parse_json("call.arguments")), levels)
    as_text = F.parse_json(F.to_json(F.array("call.arguments")))
    arguments = F.coalesce("parsed", F.variant_get(as_text, "$[0]", "variant"))
    calls = calls.select("conv_id", "turn", "message", "n", "call.id", "valid", F.struct(
        arguments.alias("arguments"), F.col("call.id").alias("id"), F.col("call.name").alias("name")).alias("body"))
    written = calls.groupBy(F.col("conv_id").alias("_caller"), F.col("message").alias("_calling")).agg(
        F.array_sort(F.collect_set(F.struct("n", F.to_json("body").alias("json"), "valid"))).alias("written"))
    origin = calls.where("id is not null").groupBy(F.col("conv_id").alias("_conv"), F.col("id").alias("_id")).agg(
        F.min(F.struct("turn", "n")).alias("origin"))
    linked = rows.join(
        written, F.col("conv_id").eqNullSafe(F.col("_caller")) & (F.col("message") == F.col("_calling")), "left").join(
        origin.hint("shuffle_hash"), F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("call_id") == F.col("_id")), "left")
    texts = F.to_json(F.struct(F.col("text").alias("content"), "role", F.col("call_id").alias("tool_call_id")))
    called = F.concat(F.lit(',"tool_calls":['), F.array_join("written.json", ","), F.lit("]}"))
    message = F.when(F.col("written").isNull(), texts).otherwise(
        F.concat(F.substring(texts, F.lit(1), F.length(texts) - 1), called))
    return linked.select(
        "conv_id",
        F.coalesce("origin.turn", "turn").alias("at"),
        F.coalesce(F.col("origin.n") + 1, F.lit(0)).alias("behind"),
        "turn", message.alias("message"),
        F.coalesce(F.size("written"), F.lit(0)).alias("calls"),
        F.coalesce(F.size(F.filter("written", lambda c: ~c["valid"])), F.lit(0)).alias("invalid"),
        (F.col("call_id").isNotNull() & F.col("origin").isNotNull()).alias("is_linked"),
        (F.col("call_id").isNotNull() & F.col("origin").isNull()).alias("is_unlinked"),
    )


def format_conversations(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id``, ``conversation`` (a JSON array of its messages) and counts of calls and results."""
    placed = F.struct("at", "behind", "turn", "message")
    return link_calls(messages, tools).groupBy("conv_id").agg(
        F.concat(F.lit("["), F.array_join(F.array_sort(F.collect_list(placed))["message"], ","), F.lit("]"))
        .alias("conversation"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("calls").alias("n_calls"),
        F.sum("invalid").alias("n_invalid_calls"),
        F.count_if("is_linked").alias("n_linked_results"),
        F.count_if("is_unlinked").alias("n_unlinked_results"),
    )
