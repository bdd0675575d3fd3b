"""Strict JSON parsing: exactly one object per input, with no type coercion."""

from pyspark.sql import DataFrame

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def with_json_object(
    df: DataFrame, json_expr: str, fields: str, output_col: str
) -> DataFrame:
    """Parse `fields` from `json_expr` into the struct `output_col`; null unless the input is one valid object.

    Spark stops parsing after the first JSON value and tolerates errors inside requested fields. The
    input is therefore validated first, with none of its fields requested, as the first element of a
    two-element array. The second is a sentinel holding the input's hash, which trailing content cannot forge.
    """
    checksum = f"xxhash64({json_expr})"
    wrapped = f"""concat('[', {json_expr}, ',{{"_seal":', string({checksum}), '}}]')"""
    items_df = df.selectExpr(
        "*",
        f"from_json({wrapped}, 'array<struct<_seal bigint>>', {_STRICT_JSON_OPTIONS}) AS _items",
    )
    is_well_formed = f"size(_items) = 2 AND get(_items, 0) IS NOT NULL AND get(_items, 1)._seal = {checksum}"
    struct_expr = (
        f"IF({is_well_formed}, from_json({json_expr}, 'struct<{fields}>'), NULL)"
    )
    # The generator blocks predicate pushdown, which would re-parse the JSON for each downstream filter.
    return items_df.selectExpr(
        "* EXCEPT (_items)", f"explode(array({struct_expr})) AS {output_col}"
    )


def json_string(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def json_number(variant: str) -> str:
    """Return the variant's value as a double if it is a JSON number, otherwise null."""
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS double))"
