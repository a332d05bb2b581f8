"""Convert chat logs with tool calls into validated, ordered training messages using only DataFrame functions.

A turn may contain any number of the blocks below alongside its prose. Calls are parsed only in assistant turns and
results only in tool turns, so blocks quoted by a user have no effect::

    <tool_call>{"id": "b", "name": "fetch", "arguments": {"page": 2}, "depends_on": ["a"]}</tool_call>
    <tool_response>{"id": "b", "content": "..."}</tool_response>

No step collects a whole conversation. Linking and ordering use only identifiers, and the text is shuffled once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trailflow.llm.corpus import sanitize_text
from trailflow.llm.json_schema import find_violations
from trailflow.operators.joins import skew_join, union_all
from trailflow.operators.ranking import first_per_key, number_rows
from trailflow.storage import materialize, materialize_and_count

# Maps each role to the message kind and enclosing tag of its blocks.
_BLOCKS = {"assistant": ("call", "tool_call"), "tool": ("result", "tool_response")}
_IS_CALL, _IS_RESULT, _IS_PROSE = (
    f"kind = '{kind}'" for kind in ("call", "result", "prose")
)
_ITERATIONS_BEFORE_POINTER_JUMPING = 3


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message (a turn's prose, a call or a result) as canonical JSON with its ``position``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tools`` has each tool's ``name`` and the JSON Schema
    of its ``parameters``. Positions are zero-based per conversation. They follow log order, except that a result
    directly follows its call, and a call follows all its dependencies. ``message`` is compact JSON with recursively
    sorted keys and numbers in their shortest form. ``problems`` is empty if a message is valid for training. It may
    contain ``malformed``, ``duplicate_id``, ``unanswered``, ``orphan_result``, ``unknown_tool``,
    ``unknown_dependency``, ``dependency_cycle`` (these calls sort last), schema violations in the arguments, and any
    schema rule that could not be checked, such as ``$.n: unchecked multipleOf``.

    Null or empty text becomes empty prose, and long text is never truncated. Rows are deduplicated. Null is a valid
    conversation id, turn or role, and the null turn sorts first. Distinct rows with the same turn number are ordered
    by hash. If calls or results share an id, the first is linked; if a tool has several schemas, the
    lexicographically greatest is used. Other columns are ignored, and empty input returns no rows.
    """
    messages = _parse_messages(turns)
    metadata = materialize(
        messages.select("at", "kind", "call", "depends_on").distinct(), "outline"
    )
    links = materialize(_join_calls_to_results(metadata), "links")
    links = materialize(
        links.join(_resolve_dependency_order(links), "call", "left"), "ordered-links"
    )

    linked = skew_join(
        metadata.filter(F.col("call.id").isNotNull()),
        links.drop("depends_on"),
        ["call"],
        "left",
    )
    metadata = linked.unionByName(
        metadata.filter(F.col("call.id").isNull()), allowMissingColumns=True
    )
    positions = _with_positions(
        materialize(metadata.select("at", *_ordering_columns()), "placement")
    )

    # A single aggregation merges each message with its position and deduplicates rows before the shuffle.
    partial_rows = union_all([_serialise(messages, tools), positions])
    merged = partial_rows.groupBy("at").agg(
        *(F.max(name).alias(name) for name in partial_rows.columns if name != "at")
    )
    return merged.select(
        "at.conv_id",
        "position",
        "at.turn",
        "kind",
        "call_id",
        F.concat("link_problems", "own_problems").alias("problems"),
        "message",
    )


def _parse_messages(turns: DataFrame) -> DataFrame:
    """Split turns into messages. ``at`` is the log position, and ``call`` is the join key for calls and results."""

    def make_parts(kind: str, bodies: Column) -> Column:
        return F.transform(
            bodies, lambda body: F.struct(F.lit(kind).alias("kind"), body.alias("body"))
        )

    parts = make_parts("prose", F.array("text"))
    for role, (kind, tag) in _BLOCKS.items():
        # An unclosed block extends to the end of the text.
        block_pattern = F.lit(rf"(?s)<{tag}>(.*?)(?:</{tag}>|\z)")
        prose = F.array_remove(
            F.array(
                F.btrim(F.regexp_replace("text", block_pattern, ""), F.lit(" \t\r\n"))
            ),
            "",
        )
        extracted = F.concat(
            make_parts("prose", prose),
            make_parts(kind, F.regexp_extract_all("text", block_pattern)),
        )
        parts = F.when(
            (F.col("role") == role) & F.col("text").contains(f"<{tag}>"), extracted
        ).otherwise(parts)

    turns = turns.select("conv_id", "turn", "role", sanitize_text().alias("text"))
    turns = turns.withColumn("tie", F.xxhash64(F.col("role").isNull(), "role", "text"))
    extracted = turns.select(
        "conv_id", "turn", "tie", "role", F.posexplode(parts).alias("slot", "part")
    )
    extracted = extracted.select(
        F.struct("conv_id", "turn", "tie", "slot").alias("at"), "role", "part.*"
    )
    parsed = extracted.withColumn(
        "block", F.when(~F.expr(_IS_PROSE), F.try_parse_json("body"))
    )
    dependencies = F.coalesce(
        _get_block_field("depends_on", "array<string>"),
        F.array(_get_block_field("depends_on", "string")),
    )
    return parsed.withColumns(
        {
            "call": F.struct(
                "at.conv_id", _get_block_field("id", "string").alias("id")
            ),
            "name": F.when(F.expr(_IS_CALL), _get_block_field("name", "string")),
            "depends_on": F.array_sort(F.array_distinct(F.array_compact(dependencies))),
        }
    )


def _get_block_field(name: str, data_type: str) -> Column:
    return F.try_variant_get("block", f"$.{name}", data_type)


def _join_calls_to_results(metadata: DataFrame) -> DataFrame:
    """Hash-join the first call for each id to its first result. Both sides are deduplicated on the join key."""
    with_ids = metadata.filter(F.col("call.id").isNotNull())
    calls = with_ids.filter(_IS_CALL).groupBy("call")
    calls = calls.agg(
        F.min("at").alias("call_at"), F.min_by("depends_on", "at").alias("depends_on")
    )
    results = (
        with_ids.filter(_IS_RESULT).groupBy("call").agg(F.min("at").alias("result_at"))
    )
    return calls.join(results.hint("shuffle_hash"), "call", "left")


def _order_key(is_cyclic: Column, behind: Column, steps: Column) -> Column:
    """Build a sort key that places a call ``steps`` dependency edges after the log position ``behind``."""
    return F.struct(
        is_cyclic.alias("cyclic"),
        behind.alias("behind"),
        steps.cast("long").alias("steps"),
    )


def _resolve_dependency_order(links: DataFrame) -> DataFrame:
    """Return a new sort key (``place``) for each call that must move, and flag calls with unknown dependencies.

    The log is already in topological order, except for calls that depend on a later call. Each of these moves after
    its last dependency, and the move propagates to its dependants in the next iteration. If this has not converged
    after a few iterations, moves also propagate by pointer jumping, along shortcuts that double in length each time.
    A cycle is detected when a path revisits a call or has more steps than there are dependency edges.
    """
    dependencies = links.select("call", "call_at", F.explode("depends_on").alias("id"))
    dependencies = dependencies.select(
        "call", "call_at", F.struct("call.conv_id", "id").alias("needed")
    )
    log_positions = links.select(
        F.col("call").alias("needed"), F.col("call_at").alias("needed_at")
    )
    dependencies, max_steps = materialize_and_count(
        skew_join(dependencies, log_positions, ["needed"], "left"), "needs"
    )
    dependencies = dependencies.withColumn("length", F.lit(1).cast("long"))

    def propagate_moves(edges: DataFrame, moved_calls: DataFrame) -> DataFrame:
        moved_calls = moved_calls.select(
            F.col("call").alias("needed"), "place", "trail"
        )
        return _propose_order_keys(skew_join(edges, moved_calls, ["needed"]), max_steps)

    initial_state = {
        "place": _order_key(F.lit(False), F.col("needed_at"), F.lit(0)),
        "trail": F.array("needed.id"),
    }
    proposals = _propose_order_keys(dependencies.withColumns(initial_state), max_steps)
    moves = proposals.limit(0)
    shortcuts = first_per_key(dependencies, ["call"], [F.desc("needed_at")])
    for iteration in count(1):
        moves, n_changed = _best_moves(moves, proposals)
        if not n_changed:
            break
        proposals = propagate_moves(dependencies, moves.filter("is_new"))
        if iteration > _ITERATIONS_BEFORE_POINTER_JUMPING:
            shortcuts = materialize(_double_pointers(shortcuts, max_steps), "shortcuts")
            proposals = proposals.union(propagate_moves(shortcuts, moves))

    dangling = (
        dependencies.filter(F.col("needed_at").isNull())
        .select("call", F.lit(True).alias("dangles"))
        .distinct()
    )
    return moves.select("call", "place").join(dangling, "call", "full")


def _double_pointers(shortcuts: DataFrame, max_steps: int) -> DataFrame:
    """Run one pointer-jumping step, extending each call's shortcut by its target's shortcut."""
    next_hops = shortcuts.select("call", "needed", "length").toDF(
        "needed", "beyond", "further"
    )
    length = F.least(F.col("length") + F.col("further"), F.lit(max_steps + 1)).alias(
        "length"
    )
    return skew_join(shortcuts, next_hops, ["needed"]).select(
        "call", "call_at", F.col("beyond").alias("needed"), length
    )


def _propose_order_keys(edges: DataFrame, max_steps: int) -> DataFrame:
    """Propose a sort key ``length`` steps after each dependency, if that is later than the call's log position."""
    steps = F.col("place.steps") + F.col("length")
    is_cyclic = (
        F.col("place.cyclic")
        | F.array_contains("trail", F.col("call.id"))
        | (steps > max_steps)
    )
    cyclic_key = _order_key(F.lit(True), F.col("call_at"), F.lit(0))
    acyclic_key = _order_key(F.lit(False), F.col("place.behind"), steps)
    return edges.filter(is_cyclic | (F.col("place.behind") >= F.col("call_at"))).select(
        "call",
        F.when(is_cyclic, cyclic_key).otherwise(acyclic_key).alias("place"),
        F.when(is_cyclic, F.array())
        .otherwise(F.array_append("trail", F.col("call.id")))
        .alias("trail"),
    )


def _best_moves(moves: DataFrame, offers: DataFrame) -> tuple[DataFrame, int]:
    """Return each call's greatest current or proposed sort key, and the number of calls whose key changed."""
    current = moves.select("call", "place", "trail", F.lit(True).alias("is_known"))
    candidates = current.union(offers.withColumn("is_known", F.lit(False)))
    best = candidates.groupBy("call").agg(
        F.max(F.struct("place", "is_known", "trail")).alias("best")
    )
    best = best.select(
        "call", "best.place", "best.trail", (~F.col("best.is_known")).alias("is_new")
    )
    observation = Observation()
    return (
        materialize(
            best.observe(observation, F.count_if("is_new").alias("calls")), "moves"
        ),
        observation.get["calls"],
    )


def _ordering_columns() -> list[Column]:
    """Return the sort key and link validation columns for messages that have been joined to their links."""
    log_position = F.col("at")
    is_call = F.expr(_IS_CALL)
    is_result = F.expr(_IS_RESULT)
    is_linked = log_position.eqNullSafe(F.col("call_at")) | log_position.eqNullSafe(
        F.col("result_at")
    )
    anchor_position = F.when(is_linked, F.col("call_at")).otherwise(log_position)
    sort_key = F.coalesce(
        F.when(is_linked, F.col("place")),
        _order_key(F.lit(False), anchor_position, F.lit(0)),
    )
    checks = {
        "duplicate_id": F.col("call_at").isNotNull() & ~is_linked,
        "unanswered": is_call & is_linked & F.col("result_at").isNull(),
        "orphan_result": is_result
        & F.col("call.id").isNotNull()
        & F.col("call_at").isNull(),
        "unknown_dependency": is_call & is_linked & F.col("dangles"),
        "dependency_cycle": is_call & sort_key["cyclic"],
    }
    return [
        F.struct(sort_key, anchor_position, is_result).alias("order"),
        _collect_problem_names(checks).alias("link_problems"),
    ]


def _collect_problem_names(checks: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )


def _with_positions(messages: DataFrame) -> DataFrame:
    """Derive per-conversation positions from global row numbers, so long conversations are range-partitioned."""
    numbered = number_rows(
        messages.withColumn("chat", F.struct("at.conv_id")), ["chat", "order"], "number"
    )
    start_offsets = materialize(
        numbered.groupBy("chat").agg(F.min("number").alias("first")), "firsts"
    )
    position = (F.col("number") - F.col("first")).alias("position")
    return skew_join(numbered.drop("order"), start_offsets, ["chat"]).select(
        "at", position, "link_problems"
    )


def _serialise(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialise each message as canonical JSON and run the validation checks that need no other messages."""
    schemas = (
        tools.groupBy("name")
        .agg(F.max("parameters").alias("parameters"))
        .withColumn("is_known", F.lit(True))
    )
    enriched = skew_join(messages, schemas, ["name"], "left")

    # Some services log the arguments as a JSON-encoded string.
    raw_args = F.coalesce(
        _get_block_field("arguments", "variant"), F.parse_json(F.lit("{}"))
    )
    decoded_args = F.when(
        F.schema_of_variant(raw_args) == "STRING",
        F.try_parse_json(raw_args.cast("string")),
    )
    enriched = enriched.withColumn(
        "arguments", F.when(F.expr(_IS_CALL), F.coalesce(decoded_args, raw_args))
    )

    call_id = F.col("call.id")
    is_call = F.expr(_IS_CALL)
    is_malformed = ~F.expr(_IS_PROSE) & (
        call_id.isNull() | (is_call & F.col("name").isNull())
    )
    problems = _collect_problem_names(
        {
            "malformed": is_malformed,
            "unknown_tool": F.col("name").isNotNull() & F.col("is_known").isNull(),
        }
    )
    violations = F.when(
        F.col("is_known"),
        find_violations(F.col("arguments"), F.try_parse_json("parameters")),
    )
    call = F.struct("arguments", "depends_on", call_id.alias("id"), "name")
    result_fields = [
        _get_block_field("content", "variant").alias("content"),
        call_id.alias("tool_call_id"),
    ]
    message = (
        F.when(
            F.expr(_IS_PROSE) | is_malformed,
            _to_canonical_json(F.col("body").alias("content")),
        )
        .when(is_call, _to_canonical_json(F.array(call).alias("tool_calls")))
        .otherwise(_to_canonical_json(*result_fields))
    )
    problems = F.concat(problems, F.coalesce(violations, F.array())).alias(
        "own_problems"
    )
    return enriched.select(
        "at", "kind", call_id.alias("call_id"), problems, message.alias("message")
    )


def _to_canonical_json(*fields: Column) -> Column:
    """Serialise ``role`` and ``fields`` via a variant, which sorts object keys and produces compact JSON."""
    return F.to_json(F.to_variant_object(F.struct("role", *fields)))
