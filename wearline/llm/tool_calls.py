"""Link, order, validate and serialise tool-calling chats using only DataFrame functions.

The input has one row per turn: conv_id, turn, role and text. Assistant text may contain calls,

    <tool_call>{"id": "b", "name": "convert", "arguments": {"x": {"$ref": "a"}}}</tool_call>

where ``{"$ref": id}`` references the result of another call, and the arguments may also be a JSON
string. A turn with the role ``tool`` contains a result, ``{"tool_call_id": "b", "content": ...}``,
and may appear anywhere in its conversation.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import with_rank
from wearline.llm.json_schema import canonical_json, find_schema_violations
from wearline.operators.skew import lookup_join
from wearline.runtime import materialize_as_parquet

CALL, RESULT = "tool_call", "tool"

_CALL_BLOCK_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_REFERENCE_PATTERN = r'\{"\$ref":"([^"]*)"\}'
_LAST_TURN = 2**63 - 1
# Rank messages in blocks of 2**10 turns so a very long conversation is spread across tasks.
_BLOCK_BITS = 10


def link_tool_calls(turns: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results and return one row per message.

    The output columns are conv_id, position (0-based), role, call_id, errors and canonical json.
    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. Assistant text comes first,
    then its calls by dependency level: independent calls, their results, the calls that depend on
    them, and so on.

    Invalid messages are kept and flagged in ``errors``: malformed_call, malformed_result,
    unknown_tool, a schema violation, duplicate_id, unanswered, duplicate_result, orphan_result
    (stays at its original turn), unresolved_reference (to a missing call or one in a later turn),
    cyclic_reference (such calls sort last), missing_role or missing_turn (sorts last). Null text is
    treated as empty, null ids form one conversation, ties on turn are broken by a hash, duplicate
    rows yield duplicate messages, and other columns are ignored.
    """
    turns = turns.select(
        "conv_id",
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        F.struct(
            F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
            F.xxhash64("role", "text").alias("tie"),
        ).alias("origin"),
        _error_array(
            missing_role=F.isnull("role"), missing_turn=F.isnull("turn")
        ).alias("errors"),
    )
    calls = materialize_as_parquet(_extract_calls(turns, tool_schemas))
    results = materialize_as_parquet(_extract_results(turns))
    links = materialize_as_parquet(_build_call_links(calls, results))
    columns = ["conv_id", "place", "role", "call_id", "errors", "json"]
    messages = (
        _extract_text_messages(turns)
        .select(columns)
        .union(_link_calls(calls, links).select(columns))
        .union(_link_results(results, links).select(columns))
        .withColumn("block", _block(F.col("place.origin")))
    )
    ranked = with_rank(messages, "position", "conv_id", "block", ["place", "json"])
    return ranked.select("conv_id", "position", "role", "call_id", "errors", "json")


def serialise_chats(messages: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Return one row per conversation: conv_id, part, n_messages, n_calls, errors, valid and json.

    Conversations longer than ``max_messages`` are split into parts to bound the row size.
    """
    part = F.call_function("div", "position", F.lit(max_messages)).alias("part")
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    errors = F.sort_array(F.array_distinct(F.flatten(F.collect_list("errors"))))
    return messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == CALL).alias("n_calls"),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("valid"),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _error_array(**conditions: Column) -> Column:
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.array_compact(F.array(*names))


def _serialise_message(**fields: Column) -> Column:
    sorted_fields = F.struct(*(fields[name].alias(name) for name in sorted(fields)))
    return F.to_json(sorted_fields, {"ignoreNullFields": "true"})


def _place(level: Column, index: Column) -> Column:
    """Build the message sort key: turn, dependency level, calls before results, original order."""
    is_result = F.lit(False).alias("answer")
    return F.struct("origin", level.alias("wave"), is_result, index.alias("index"))


def _default_sort_key() -> Column:
    return _place(F.lit(-1), F.lit(0))


def _block(origin: Column) -> Column:
    """Return the block key: a range of turn numbers, or a hash range for unnumbered turns."""
    hash_bucket = F.when(
        origin["turn"] == _LAST_TURN, F.shiftright(origin["tie"], 64 - _BLOCK_BITS)
    )
    return F.struct(F.shiftright(origin["turn"], _BLOCK_BITS), hash_bucket)


def _key(call_id_col: str) -> Column:
    return F.struct("conv_id", F.col(call_id_col).alias("call_id")).alias("key")


def _get_string_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "string")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; lambdas would otherwise recompute it."""
    return F.transform(F.array(value), func)[0]


def _extract_text_messages(turns: DataFrame) -> DataFrame:
    """Extract plain-text messages, skipping tool results and turns that contain only calls."""
    text = F.col("text")
    has_calls = F.col("role").eqNullSafe("assistant") & text.contains("<tool_call>")
    stripped = F.btrim(
        F.regexp_replace(text, _CALL_BLOCK_PATTERN, ""), F.lit(" \t\r\n")
    )
    return turns.filter(
        ~F.col("role").eqNullSafe(RESULT) & ~(has_calls & (stripped == ""))
    ).withColumns(
        {
            "place": _default_sort_key(),
            "call_id": F.lit(None).cast("string"),
            "json": _serialise_message(
                role=F.col("role"), content=F.when(has_calls, stripped).otherwise(text)
            ),
        }
    )


def _parse_call(written: Column) -> Column:
    def extract_fields(call: Column) -> Column:
        arguments = canonical_json(
            F.coalesce(_get_string_field(call, "arguments"), F.lit("{}"))
        )
        ref_ids = F.regexp_extract_all(
            F.coalesce(arguments, F.lit("")), F.lit(_REFERENCE_PATTERN)
        )
        return F.struct(
            _get_string_field(call, "id").alias("call_id"),
            _get_string_field(call, "name").alias("name"),
            arguments.alias("arguments"),
            F.array_distinct(ref_ids).alias("needs"),
            written.alias("written"),
        )

    return _let(F.try_parse_json(written), extract_fields)


def _topological_levels(calls: Column) -> Column:
    """Compute the dependency level of each call in a turn with Kahn's algorithm.

    Calls blocked by a cycle get the number of calls as a sentinel level. References to earlier
    turns need no sorting, since a result follows its call within the same turn.
    """
    n_calls = F.size(calls)

    def assign_level(levels: Column, level: Column) -> Column:
        def get_pending_id(call: Column, call_level: Column) -> Column:
            return F.when(call_level == n_calls, call["call_id"])

        def update_levels(pending_ids: Column) -> Column:
            def update_call_level(call: Column, call_level: Column) -> Column:
                is_blocked = F.arrays_overlap(call["needs"], pending_ids)
                return F.when(is_blocked, call_level).otherwise(
                    F.least(call_level, level)
                )

            return F.zip_with(calls, levels, update_call_level)

        no_progress = (level > 0) & ~F.array_contains(levels, level - 1)
        pending_ids = F.array_compact(F.zip_with(calls, levels, get_pending_id))
        return F.when(no_progress, levels).otherwise(_let(pending_ids, update_levels))

    initial_levels = F.array_repeat(n_calls, n_calls)
    return F.aggregate(F.sequence(F.lit(0), n_calls - 1), initial_levels, assign_level)


def _extract_calls(turns: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    def with_levels(calls: Column) -> Column:
        def annotate_call(call: Column, level: Column) -> Column:
            return call.withField("wave", level).withField(
                "cyclic", level == F.size(calls)
            )

        return F.zip_with(calls, _topological_levels(calls), annotate_call)

    parsed = F.transform(
        F.regexp_extract_all("text", F.lit(_CALL_BLOCK_PATTERN)), _parse_call
    )
    name, arguments = F.col("name"), F.col("parsed")
    is_malformed = F.isnull("call_id") | F.isnull(name) | F.isnull("arguments")
    errors = F.when(is_malformed, F.lit(["malformed_call"]))
    for tool, schema in tool_schemas.items():
        errors = errors.when(name == tool, find_schema_violations(arguments, schema))
    errors = errors.otherwise(F.lit(["unknown_tool"]))
    return (
        turns.filter(
            (F.col("role") == "assistant") & F.col("text").contains("<tool_call>")
        )
        .select("conv_id", "origin", "errors", F.posexplode(_let(parsed, with_levels)))
        .select("*", "col.*", F.try_parse_json("col.arguments").alias("parsed"))
        .select(
            "conv_id",
            "call_id",
            "name",
            "needs",
            _place(F.col("wave"), F.col("pos")).alias("place"),
            F.concat(
                "errors", errors, _error_array(cyclic_reference=F.col("cyclic"))
            ).alias("errors"),
            _serialise_message(
                role=F.lit(CALL),
                id=F.col("call_id"),
                name=name,
                arguments=F.when(~is_malformed, arguments),
                content=F.when(is_malformed, F.col("written")),
            ).alias("json"),
        )
    )


def _extract_results(turns: DataFrame) -> DataFrame:
    result = F.try_parse_json("text")
    call_id = _get_string_field(result, "tool_call_id")
    content = F.when(call_id.isNull(), F.col("text").cast("variant"))
    content = content.otherwise(F.try_variant_get(result, "$.content", "variant"))
    return turns.filter(F.col("role") == RESULT).select(
        "conv_id",
        call_id.alias("call_id"),
        F.to_json(content).alias("content"),
        _default_sort_key().alias("place"),
        "errors",
    )


def _build_call_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call id, pre-aggregating both sides so duplicate ids can't fan out."""
    call_stats = (
        calls.filter(F.isnotnull("call_id"))
        .groupBy(_key("call_id"))
        .agg(
            F.min(F.struct("place", "name")).alias("call"),
            F.count("*").alias("n_calls"),
        )
    )
    result_counts = results.groupBy(_key("call_id")).agg(
        F.count("*").alias("n_results")
    )
    links = materialize_as_parquet(
        call_stats.join(result_counts.hint("shuffle_hash"), "key", "left")
    )
    references = calls.withColumn("needed", F.explode("needs")).select(
        _key("needed"), _key("call_id").alias("referrer"), "place"
    )
    unresolved = (
        lookup_join(references, links, ["key"], "left")
        .filter(F.isnull("call") | (F.col("call.place.origin") > F.col("place.origin")))
        .select(F.col("referrer").alias("key"), F.lit(True).alias("unresolved"))
        .distinct()
    )
    return links.join(unresolved.hint("shuffle_hash"), "key", "left")


def _with_links(df: DataFrame, links: DataFrame) -> DataFrame:
    return lookup_join(df.select("*", _key("call_id")), links, ["key"], "left")


def _link_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    errors = _error_array(
        duplicate_id=F.col("n_calls") > 1,
        unanswered=F.isnotnull("call_id") & F.isnull("n_results"),
        unresolved_reference=F.col("unresolved"),
    )
    linked = _with_links(calls, links)
    return linked.withColumns(
        {"role": F.lit(CALL), "errors": F.concat("errors", errors)}
    )


def _link_results(results: DataFrame, links: DataFrame) -> DataFrame:
    errors = _error_array(
        malformed_result=F.isnull("call_id"),
        orphan_result=F.isnotnull("call_id") & F.isnull("call"),
        duplicate_result=F.col("n_results") > 1,
    )
    role = F.lit(RESULT)
    content = F.try_parse_json("content")
    message = _serialise_message(
        role=role, id=F.col("call_id"), name=F.col("call.name"), content=content
    )
    return _with_links(results, links).withColumns(
        {
            "role": role,
            "place": F.coalesce(
                F.col("call.place").withField("answer", F.lit(True)), "place"
            ),
            "errors": F.concat("errors", errors),
            "json": message,
        }
    )
