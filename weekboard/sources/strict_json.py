"""Strict JSON parsing against a declared schema.

``from_json`` coerces numbers and objects to text where a string is declared, and ignores anything
after the first value. To validate the actual types, this module parses leaf fields as variants. To
detect trailing or truncated content, it wraps the input as the first element of a two-element array.
The second element is a sentinel containing the input's SHA-256 checksum, which the input can't forge.
"""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode_outer,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Variant types accepted for each declared leaf type. VOID is JSON null.
_ACCEPTED_TYPES = {
    "string": ("VOID", "STRING"),
    "boolean": ("VOID", "BOOLEAN"),
    "bigint": ("VOID", "BIGINT"),
    "array<string>": ("VOID", "ARRAY<VOID>", "ARRAY<STRING>"),
}


def _is_leaf(data_type: DataType) -> bool:
    return data_type.simpleString() in (*_ACCEPTED_TYPES, "double", "variant")


def _with_variant_leaves(data_type: DataType) -> DataType:
    if _is_leaf(data_type):
        return VariantType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    return StructType(
        [StructField(f.name, _with_variant_leaves(f.dataType)) for f in data_type]
    )


def _conforms_to_schema(value: Column, data_type: DataType) -> Column:
    """Return false if any leaf doesn't match its declared type, otherwise true or null."""
    if isinstance(data_type, VariantType):
        return lit(True)
    if data_type.simpleString() == "double":
        return schema_of_variant(value).rlike("^(?:VOID|BIGINT|DECIMAL|DOUBLE)")
    if _is_leaf(data_type):
        return schema_of_variant(value).isin(*_ACCEPTED_TYPES[data_type.simpleString()])
    if isinstance(data_type, ArrayType):
        return forall(
            value, lambda item: _conforms_to_schema(item, data_type.elementType)
        )
    return reduce(
        operator.and_,
        (_conforms_to_schema(value[f.name], f.dataType) for f in data_type),
    )


@cache
def _parse_strict_json(text_column: str, schema: str) -> Column:
    target_schema = DataType.fromDDL(schema)
    item_schema = _with_variant_leaves(target_schema).add("seal", StringType())
    envelope_schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )
    checksum = sha2(text_column, 256)
    wrapped_json = concat(
        lit('{"items":['), text_column, lit(',{"seal":"'), checksum, lit('"}]}')
    )

    def validate_and_cast(parsed: Column) -> Column:
        items = parsed["items"]
        document = get(items, 0)
        is_complete = (size(items) == 2) & (get(items, 1)["seal"] == checksum)
        is_well_formed = parsed["corrupt"].isNull() & is_complete & document.isNotNull()
        typed_document = struct(
            *(
                document[f.name].try_cast(f.dataType).alias(f.name)
                for f in target_schema
            )
        )
        return when(
            is_well_formed
            & coalesce(_conforms_to_schema(document, target_schema), lit(True)),
            typed_document,
        )

    return transform(
        array(from_json(wrapped_json, envelope_schema, _JSON_OPTIONS)),
        validate_and_cast,
    )


def parse_documents(df: DataFrame, text_column: str, schema: str) -> DataFrame:
    """Add ``document``: the parsed text, or null unless it is one complete JSON object matching the schema.

    Missing and null fields are parsed as null, and undeclared fields are ignored.
    """
    # Exploding a single-element array blocks predicate pushdown, so each value is parsed exactly once.
    return df.withColumn(
        "document", explode_outer(_parse_strict_json(text_column, schema))
    )
