"""Strict JSON parsing, canonicalization and schema validation, as expressions on Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_ARRAY_TYPE = "array<string>"
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_strict_json(text: Column) -> Column:
    """Parse text as JSON, returning null unless it contains exactly one well-formed value.

    Spark's parser ignores trailing content, so the text is wrapped in an array and followed by a sentinel that the
    input cannot forge.
    """
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    ).try_cast("array<variant>")
    return _let(
        wrapped,
        lambda items: F.when(
            F.get(items, 1).try_cast("string") == sentinel, F.get(items, 0)
        ),
    )


def to_canonical_json(value: Column) -> Column:
    """Serialize to JSON with sorted keys, no whitespace between tokens, and no trailing zeros in decimals."""
    return F.to_json(value)


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return a sorted array of JSON Schema violations, each formatted like ``$.items[0].count: minimum``.

    Checks ``type``, ``enum``, ``const``, ``required``, ``properties``, ``additionalProperties``, ``items``, bounds
    on numbers, lengths and item counts, and ``pattern``, at any depth. Other keywords are ignored. The schema is a
    column, so it can vary by row. Traversal is breadth-first because Spark expressions cannot recurse.
    """

    def validate_level(state: Column, _: Column) -> Column:
        violations = F.concat(
            state["problems"],
            F.flatten(F.transform(state["nodes"], _find_node_violations)),
        )
        return F.struct(
            F.flatten(F.transform(state["nodes"], _child_nodes)).alias("nodes"),
            violations.alias("problems"),
        )

    root = _build_node(F.lit("$"), value, schema)
    initial_state = F.struct(
        F.array(root).alias("nodes"),
        F.array().cast(_STRING_ARRAY_TYPE).alias("problems"),
    )
    # The number of objects in the schema is an upper bound on its nesting depth.
    levels = F.sequence(
        F.lit(0), F.regexp_count(to_canonical_json(schema), F.lit("[{]"))
    )
    return F.aggregate(
        levels,
        initial_state,
        validate_level,
        lambda state: F.sort_array(state["problems"]),
    )


def _let(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    keywords = F.nvl(
        schema.try_cast("map<string, variant>"),
        F.create_map().cast("map<string, variant>"),
    )
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        to_canonical_json(value).alias("text"),
        keywords.alias("keywords"),
        (F.when(F.size(keywords) == 0, to_canonical_json(schema)) == "false").alias(
            "forbidden"
        ),
    )


def _find_node_violations(node: Column) -> Column:
    keywords = node["keywords"]
    value = node["value"]
    text = node["text"]
    number = text.try_cast("double")
    string = F.when(text.startswith('"'), value.try_cast("string"))
    n_items = F.array_size(value.try_cast("array<variant>"))

    def get_limit(keyword: str) -> Column:
        return keywords[keyword].try_cast("double")

    allowed_types = F.nvl(
        keywords["type"].try_cast(_STRING_ARRAY_TYPE),
        F.array(keywords["type"].try_cast("string")),
    )
    checks = {
        "not allowed": node["forbidden"],
        "type": keywords["type"].isNotNull()
        & ~F.arrays_overlap(allowed_types, _infer_json_types(text)),
        "enum": ~F.exists(
            keywords["enum"].try_cast("array<variant>"),
            lambda allowed: _to_json_text(allowed) == text,
        ),
        "const": to_canonical_json(keywords["const"]) != text,
        "minimum": get_limit("minimum") > number,
        "maximum": get_limit("maximum") < number,
        "exclusiveMinimum": get_limit("exclusiveMinimum") >= number,
        "exclusiveMaximum": get_limit("exclusiveMaximum") <= number,
        "minLength": get_limit("minLength") > F.length(string),
        "maxLength": get_limit("maxLength") < F.length(string),
        "pattern": ~F.regexp_like(string, keywords["pattern"].try_cast("string")),
        "minItems": get_limit("minItems") > n_items,
        "maxItems": get_limit("maxItems") < n_items,
    }
    violations = F.array(
        *(
            F.when(failed, F.concat(node["path"], F.lit(f": {keyword}")))
            for keyword, failed in checks.items()
        )
    )
    missing_keys = F.array_except(
        keywords["required"].try_cast(_STRING_ARRAY_TYPE), F.json_object_keys(text)
    )
    key_violations = F.transform(
        missing_keys,
        lambda key: F.concat(node["path"], F.lit("."), key, F.lit(": required")),
    )
    return F.array_compact(
        F.concat(violations, F.nvl(key_violations, F.array().cast(_STRING_ARRAY_TYPE)))
    )


def _to_json_text(value: Column) -> Column:
    return F.nvl(to_canonical_json(value), F.lit("null"))


def _infer_json_types(text: Column) -> Column:
    """Infer JSON Schema types from a value's canonical text. A whole number is both ``number`` and ``integer``."""
    types = F.when(
        text.try_cast("double") % 1 == 0, F.array(F.lit("number"), F.lit("integer"))
    )
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        types = types.when(text.startswith(first_char), F.array(F.lit(type_name)))
    return types.otherwise(F.array(F.lit("number")))


def _child_nodes(node: Column) -> Column:
    """Return nodes for the object properties or array items that have a subschema."""
    keywords, path = node["keywords"], node["path"]

    def build_property_node(entry: Column) -> Column:
        declared_schema = keywords["properties"].try_cast("map<string, variant>")[
            entry["key"]
        ]
        schema = F.nvl(declared_schema, keywords["additionalProperties"])
        return F.when(
            schema.isNotNull(),
            _build_node(
                F.concat(path, F.lit("."), entry["key"]), entry["value"], schema
            ),
        )

    def build_item_node(value: Column, index: Column) -> Column:
        return _build_node(
            F.format_string("%s[%d]", path, index), value, keywords["items"]
        )

    properties = F.transform(
        F.map_entries(node["value"].try_cast("map<string, variant>")),
        build_property_node,
    )
    items = F.when(
        keywords["items"].isNotNull(),
        F.transform(node["value"].try_cast("array<variant>"), build_item_node),
    )
    return F.array_compact(F.coalesce(properties, items, F.array()))
