"""Validate JSON values against per-row JSON Schemas using only column expressions.

Supported keywords are ``type``, ``enum``, ``const``, ``pattern``, ``required``, ``properties``,
``additionalProperties``, ``items``, bounds on numbers, string lengths and array sizes, ``allOf``, ``anyOf``, ``oneOf``,
``not``, and ``$ref`` with a pointer into the same schema. A value subject to any other constraint is reported as
``unchecked``, so it never passes silently. Annotations (including ``format``) and non-standard keywords are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailflow.sources.json_documents import json_type

_COMBINATOR_KEYWORDS = ["anyOf", "oneOf", "not"]
_UNSUPPORTED_KEYWORDS = [
    *(
        "multipleOf",
        "uniqueItems",
        "contains",
        "prefixItems",
        "unevaluatedItems",
        "minProperties",
        "maxProperties",
    ),
    *(
        "patternProperties",
        "propertyNames",
        "unevaluatedProperties",
        "dependencies",
        "dependentRequired",
    ),
    *("dependentSchemas", "if", "$dynamicRef", "$recursiveRef"),
]
# A scope identifies the innermost combinator branch a value is validated under. It is null outside any combinator.
_SCOPE_SCHEMA = "struct<choice: string, branch: int>"
_STATE_SCHEMA = f"""struct<
    nodes: array<struct<
        path: string, value: variant, kind: string, schema: variant, scope: {_SCOPE_SCHEMA}, followed: array<string>>>,
    found: array<struct<scope: {_SCOPE_SCHEMA}, text: string, certain: boolean>>,
    choices: array<struct<scope: {_SCOPE_SCHEMA}, path: string, id: string, rule: string, branches: int>>>"""


def find_violations(value: Column, schema: Column) -> Column:
    """Validate a variant ``value`` against a variant ``schema``, returning sorted messages like ``$.limit: maximum``.

    The value and schema are traversed together, one nesting level per step, so the query plan is independent of depth.
    Combinators such as ``anyOf`` are then resolved from the innermost outwards.
    """

    def finalize(state: Column) -> Column:
        violations = F.aggregate(
            F.reverse(state["choices"]), state["found"], _resolve_combinator
        )
        unresolved_refs = F.transform(
            state["nodes"],
            lambda node: F.concat(node["path"], F.lit(": unchecked $ref")),
        )
        return F.array_sort(F.array_union(violations["text"], unresolved_refs))

    return F.transform(
        F.transform(F.array(schema), lambda root: _walk(value, root)), finalize
    )[0]


def _walk(value: Column, root: Column) -> Column:
    def descend(state: Column) -> Column:
        def visit(node: Column, index: Column) -> Column:
            # The running combinator count keeps IDs unique across all steps that add a combinator.
            node_id = F.concat_ws("/", F.size(state["choices"]), index)
            keywords = F.array(
                F.coalesce(F.map_keys(_get_members(node["schema"])), F.array())
            )
            return F.transform(
                keywords,
                lambda node_keywords: _visit_node(node, node_keywords, node_id, root),
            )[0]

        def merge_results(results: Column) -> Column:
            def is_active(node: Column) -> Column:
                """Exclude nodes in failed branches. Without pruning, recursive combinators take exponential time."""
                failed_scopes = F.filter(
                    F.flatten(results["found"]), lambda violation: violation["certain"]
                )["scope"]
                return node["scope"].isNull() | ~F.exists(
                    failed_scopes, lambda scope: scope.eqNullSafe(node["scope"])
                )

            merged = (
                F.concat(state[name], F.flatten(results[name])).alias(name)
                for name in ("found", "choices")
            )
            return F.struct(
                F.filter(F.flatten(results["nodes"]), is_active).alias("nodes"), *merged
            )

        return F.transform(F.array(F.transform(state["nodes"], visit)), merge_results)[
            0
        ]

    def iterate(
        step: Callable[[Column], Column], last_index: Column, initial: Column
    ) -> Column:
        indexes = F.sequence(F.lit(0), last_index)
        return F.aggregate(
            indexes,
            initial,
            lambda acc, _: F.when(F.size(acc["nodes"]) > 0, step(acc)).otherwise(acc),
        )

    # A $ref may traverse the schema again at each nesting level of the value.
    max_steps = F.regexp_count(F.to_json(root), F.lit(r"\{"))
    max_depth = F.regexp_count(_to_json_text(value), F.lit(r"[\[{]"))
    initial = F.struct(
        F.array(_make_node(F.lit("$"), value, root, F.lit(None))), F.array(), F.array()
    ).cast(_STATE_SCHEMA)
    return iterate(lambda state: iterate(descend, max_steps, state), max_depth, initial)


def _visit_node(
    node: Column, keywords: Column, node_id: Column, root: Column
) -> Column:
    """Return a struct of the node's successors (``nodes``), violations (``found``) and combinators (``choices``)."""

    def get_subschemas(keyword: Column) -> Column:
        keyword_value = _get_members(node["schema"])[keyword]
        return (
            F.when(
                keyword == "$ref",
                F.filter(
                    F.array(_resolve_ref(node, root)), lambda target: target.isNotNull()
                ),
            )
            .when(keyword == "not", F.array(keyword_value))
            .otherwise(
                F.coalesce(
                    F.try_variant_get(keyword_value, "$", "array<variant>"), F.array()
                )
            )
        )

    def expand_branches(keyword: Column) -> Column:
        def make_branch(schema: Column, index: Column) -> Column:
            branch_scope = F.struct(
                F.concat(node_id, keyword).alias("choice"), index.alias("branch")
            )
            scope = F.when(keyword.isin(_COMBINATOR_KEYWORDS), branch_scope).otherwise(
                node["scope"]
            )
            new_refs = F.when(
                keyword == "$ref", F.array(_get_keyword(node, "$ref", "string"))
            ).otherwise(F.array())
            branch_node = node.withField("schema", schema).withField("scope", scope)
            return branch_node.withField(
                "followed", F.concat(node["followed"], new_refs)
            )

        return F.transform(get_subschemas(keyword), make_branch)

    def make_combinator(keyword: Column) -> Column:
        fields = {
            "id": F.concat(node_id, keyword),
            "rule": keyword,
            "branches": F.size(get_subschemas(keyword)),
        }
        return _make_struct(scope=node["scope"], path=node["path"], **fields)

    branch_nodes = F.flatten(
        F.transform(
            _filter_keywords(keywords, ["$ref", "allOf", *_COMBINATOR_KEYWORDS]),
            expand_branches,
        )
    )
    return _make_struct(
        nodes=F.concat(_get_child_nodes(node), branch_nodes),
        found=F.concat(
            F.transform(
                _validate_node(node),
                lambda message: _make_violation(node, message, certain=True),
            ),
            F.transform(
                _report_unchecked_rules(node, keywords, root),
                lambda message: _make_violation(node, message, certain=False),
            ),
        ),
        choices=F.transform(
            _filter_keywords(keywords, _COMBINATOR_KEYWORDS), make_combinator
        ),
    )


def _resolve_combinator(found: Column, choice: Column) -> Column:
    """Replace a combinator's branch violations with its overall result, or with the unchecked rules it depends on."""
    in_scope = F.filter(
        found, lambda violation: violation["scope"]["choice"] == choice["id"]
    )
    out_of_scope = F.filter(
        found, lambda violation: ~violation["scope"]["choice"].eqNullSafe(choice["id"])
    )

    def count_valid_branches(violations: Column) -> Column:
        return choice["branches"] - F.size(
            F.array_distinct(violations["scope"]["branch"])
        )

    min_valid = count_valid_branches(in_scope)
    max_valid = count_valid_branches(F.filter(in_scope, lambda v: v["certain"]))
    keyword = choice["rule"]
    is_violated = F.when(keyword == "not", min_valid > 0).otherwise(
        (max_valid == 0) | ((keyword == "oneOf") & (min_valid > 1))
    )
    combinator_violation = _make_violation(
        choice, F.concat_ws(": ", choice["path"], keyword), certain=True
    )
    unchecked = F.filter(in_scope, lambda violation: ~violation["certain"])["text"]
    return (
        F.when(is_violated, F.concat(out_of_scope, F.array(combinator_violation)))
        .when(
            (min_valid == max_valid) | ((keyword == "anyOf") & (min_valid > 0)),
            out_of_scope,
        )
        .otherwise(
            F.concat(
                out_of_scope,
                F.transform(
                    unchecked,
                    lambda message: _make_violation(choice, message, certain=False),
                ),
            )
        )
    )


def _resolve_ref(node: Column, root: Column) -> Column:
    """Return the target schema of a ``$ref``, or null if it is external or was already followed for this value."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        item = F.get(
            F.try_variant_get(schema, "$", "array<variant>"), key.try_cast("int")
        )
        return F.coalesce(_get_members(schema)[key], item)

    reference = _get_keyword(node, "$ref", "string")
    pointer = F.try_url_decode(F.replace(reference, F.lit("+"), F.lit("%2B")))
    # A nested ``$id`` would change the base URI of the pointers under it.
    root_id_count = _get_members(root)["$id"].isNotNull().cast("int")
    has_single_base_uri = (
        F.regexp_count(F.to_json(root), F.lit(r'"\$id":"[^#]')) <= root_id_count
    )
    is_resolvable = (
        pointer.rlike("^#(/|$)")
        & ~F.array_contains(node["followed"], reference)
        & has_single_base_uri
    )
    return F.when(
        is_resolvable,
        F.aggregate(
            F.regexp_extract_all(pointer, F.lit("/([^/]*)")), root, resolve_token
        ),
    )


def _get_valid_pattern(node: Column) -> Column:
    """Return ``pattern`` if it compiles, otherwise null. Matching against an invalid regex would fail the job."""
    pattern = _get_keyword(node, "pattern", "string")
    return F.when(
        pattern.isNotNull(),
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern),
    )


def _report_unchecked_rules(node: Column, keywords: Column, root: Column) -> Column:
    unchecked_conditions = {
        "$ref": _resolve_ref(node, root).isNull(),
        "pattern": (node["kind"] == "string") & _get_valid_pattern(node).isNull(),
        "items": _get_keyword(node, "items", "array<variant>").isNotNull(),
    }

    def is_unchecked(keyword: Column) -> Column:
        result = keyword.isin(_UNSUPPORTED_KEYWORDS)
        for name, condition in unchecked_conditions.items():
            result = F.when(keyword == name, condition).otherwise(result)
        return result

    unchecked_keywords = F.filter(keywords, is_unchecked)
    return F.transform(
        unchecked_keywords,
        lambda keyword: F.concat(node["path"], F.lit(": unchecked "), keyword),
    )


def _make_struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _make_node(path: Column, value: Column, schema: Column, scope: Column) -> Column:
    visited_refs = F.array().cast("array<string>")
    return _make_struct(
        path=path,
        value=value,
        kind=json_type(_to_json_text(value)),
        schema=schema,
        scope=scope,
        followed=visited_refs,
    )


def _make_violation(source: Column, message: Column, *, certain: bool) -> Column:
    return _make_struct(scope=source["scope"], text=message, certain=F.lit(certain))


def _filter_keywords(keywords: Column, names: list[str]) -> Column:
    return F.filter(keywords, lambda keyword: keyword.isin(names))


def _get_members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _to_json_text(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", data_type)


def _get_value(node: Column, data_type: str) -> Column:
    return F.try_variant_get(node["value"], "$", data_type)


def _validate_node(node: Column) -> Column:
    """Return a node's violation messages. Comparisons put the keyword first to short-circuit when it is absent."""
    value_type = node["kind"]
    number = F.when(value_type == "number", _to_json_text(node["value"]).cast("double"))
    string_length = F.when(value_type == "string", F.length(_get_value(node, "string")))
    item_count = F.array_size(_get_value(node, "array<variant>"))

    def get_bound(name: str) -> Column:
        return F.to_json(_get_keyword(node, name, "variant")).try_cast("double")

    def get_exclusive_bound(name: str) -> Column:
        """Return the exclusive bound. Older drafts use ``true`` to make ``minimum`` or ``maximum`` exclusive."""
        bound_json = F.to_json(
            _get_keyword(node, f"exclusive{name.title()}", "variant")
        )
        return F.when(bound_json == "true", get_bound(name)).otherwise(
            bound_json.try_cast("double")
        )

    # Substring matching works for a single type or a list of types because no type name contains another.
    allowed_types = F.to_json(_get_keyword(node, "type", "variant"))
    matches_integer = allowed_types.contains("integer") & F.coalesce(
        number % 1 == 0, F.lit(False)
    )
    enum_values = F.transform(
        _get_keyword(node, "enum", "array<variant>"), _to_json_text
    )
    pattern = _get_valid_pattern(node)
    failure_conditions = {
        "not allowed": ~F.try_variant_get(node["schema"], "$", "boolean"),
        "type": ~(allowed_types.contains(value_type) | matches_integer),
        "enum": ~F.array_contains(enum_values, _to_json_text(node["value"])),
        "const": F.to_json(_get_keyword(node, "const", "variant"))
        != _to_json_text(node["value"]),
        "pattern": F.when(
            (value_type == "string") & pattern.isNotNull(),
            ~F.regexp_like(_get_value(node, "string"), pattern),
        ),
        "minimum": get_bound("minimum") > number,
        "maximum": get_bound("maximum") < number,
        "exclusiveMinimum": get_exclusive_bound("minimum") >= number,
        "exclusiveMaximum": get_exclusive_bound("maximum") <= number,
        "minLength": get_bound("minLength") > string_length,
        "maxLength": get_bound("maxLength") < string_length,
        "minItems": get_bound("minItems") > item_count,
        "maxItems": get_bound("maxItems") < item_count,
    }
    messages = [
        F.when(condition, F.concat(node["path"], F.lit(f": {rule}")))
        for rule, condition in failure_conditions.items()
    ]
    present_keys = F.map_keys(_get_value(node, "map<string, variant>"))
    missing_keys = F.coalesce(
        F.array_except(_get_keyword(node, "required", "array<string>"), present_keys),
        F.array(),
    )
    required_messages = F.transform(
        missing_keys,
        lambda name: F.concat(node["path"], F.lit("."), name, F.lit(": required")),
    )
    return F.array_compact(F.concat(F.array(*messages), required_messages))


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object member or array item that has a subschema."""

    def get_fallback_schema(name: str, unsupported_keyword: str) -> Column:
        """Return the ``name`` subschema, or null if an unsupported sibling keyword makes its coverage unknown."""
        return F.when(
            _get_keyword(node, unsupported_keyword, "variant").isNull(),
            _get_keyword(node, name, "variant"),
        )

    def make_member_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _get_keyword(node, "properties", "map<string, variant>"), entry["key"]
        )
        schema = F.coalesce(
            property_schema,
            get_fallback_schema("additionalProperties", "patternProperties"),
        )
        return _make_node(
            F.concat(node["path"], F.lit("."), entry["key"]),
            entry["value"],
            schema,
            node["scope"],
        )

    def make_item_node(value: Column, index: Column) -> Column:
        path = F.format_string("%s[%d]", node["path"], index)
        return _make_node(
            path, value, get_fallback_schema("items", "prefixItems"), node["scope"]
        )

    members = F.transform(
        F.map_entries(_get_value(node, "map<string, variant>")), make_member_node
    )
    children = F.coalesce(
        members,
        F.transform(_get_value(node, "array<variant>"), make_item_node),
        F.array(),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())
