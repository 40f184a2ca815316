"""Strict, typed extraction of fields from JSON objects stored in a string column."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_PARSED_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "variant": VariantType(),
}

# Matches strings that may have been coerced from a JSON array, object, number or boolean.
_MAYBE_NON_STRING_PATTERN = r'\A(\[|\{|([-+.\deE]+|"?-?Infinity"?|true|false)\z)'

# Field name of the two sentinel objects placed around the input before parsing.
_SENTINEL = "__seal__"


class JsonField(NamedTuple):
    """A JSON field name and the SQL type to parse it as: string, double or a decimal."""

    name: str
    kind: str


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that uses it."""
    return F.explode(F.array(value))


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Add ``is_object`` and one column per field, null unless the field has the expected JSON type.

    ``from_json`` coerces any value to a string if the schema asks for one. The few records that may
    have been coerced, or that fail to parse, are parsed again as variants, which preserve the JSON
    type but are twice as expensive to read.
    """
    field_types = {
        field.name: "string" if field.kind == "string" else "double"
        for field in fields.values()
    }
    maybe_coerced = F.lit(False)
    for index, field_type in enumerate(field_types.values()):
        if field_type == "string":
            maybe_coerced |= F.col(f"_plain.m{index}").rlike(_MAYBE_NON_STRING_PATTERN)
    parsed_df = _with_parsed_struct(df, "_plain", F.col(json_col), field_types)
    parsed_df = parsed_df.withColumn(
        "_plain", F.when(maybe_coerced, None).otherwise(F.col("_plain"))
    )
    json_to_reparse = F.when(F.col("_plain").isNull(), F.col(json_col))
    parsed_df = _with_parsed_struct(
        parsed_df, "_variants", json_to_reparse, dict.fromkeys(field_types, "variant")
    )

    def extract_field(field: JsonField) -> Column:
        value = _get_field_value(
            list(field_types).index(field.name), field_types[field.name]
        )
        return (
            _parse_decimal(value, F.col(json_col), field)
            if field.kind.startswith("decimal")
            else value
        )

    field_columns = [extract_field(field).alias(name) for name, field in fields.items()]
    is_object = F.expr("_plain IS NOT NULL OR _variants IS NOT NULL AS is_object")
    return parsed_df.select(
        *df.columns, F.inline(F.array(F.struct(is_object, *field_columns)))
    )


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add an array of ``key`` and variant ``value`` entries, null unless the input is a single JSON object."""
    parsed_df = _with_single_json_value(
        df, output_col, F.col(json_col), MapType(StringType(), VariantType())
    )
    return parsed_df.withColumn(output_col, F.map_entries(output_col))


def get_json_field(entries: Column, key: Column | str) -> Column:
    """Return the variant value for ``key``, using the last entry if the key is duplicated."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )["value"]


def json_number(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def variant_to_int(value: Column) -> Column:
    """Cast a variant to int, returning null unless it is an integer literal that fits in 32 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _with_parsed_struct(
    df: DataFrame, output_col: str, raw_json: Column, field_types: Mapping[str, str]
) -> DataFrame:
    """Add a struct of parsed fields, null unless the input is a single object matching ``field_types``.

    Struct fields are named by position because Spark names are case-insensitive and JSON keys are not.
    """
    types_with_sentinel = {**field_types, _SENTINEL: "string"}
    schema = StructType(
        [
            StructField(name, _PARSED_TYPES[dtype])
            for name, dtype in types_with_sentinel.items()
        ]
    )
    positional_ddl = ", ".join(
        f"m{index}: {dtype}" for index, dtype in enumerate(types_with_sentinel.values())
    )
    parsed_df = _with_single_json_value(df, output_col, raw_json, schema)
    return parsed_df.withColumn(
        output_col, F.col(output_col).cast(f"struct< {positional_ddl} >")
    )


def _with_single_json_value(
    df: DataFrame, name: str, raw_json: Column, schema: StructType | MapType
) -> DataFrame:
    """Add the parsed JSON, null unless the input is exactly one complete value matching ``schema``.

    ``from_json`` ignores trailing content, so the input is parsed inside an array, between two sentinel
    objects. The sentinels contain a hash of the input, so the input cannot forge them.
    """
    checksum = F.xxhash64(raw_json).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL}":"'), checksum, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        raw_json,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    wrapper_schema = (
        StructType().add("items", ArrayType(schema)).add("broken", StringType())
    )
    items = F.col(name)["items"]
    is_valid = F.col(name)["broken"].isNull() & (F.size(items) == 3)
    for sentinel_index in (0, 2):
        is_valid &= (
            F.get(items, sentinel_index)[_SENTINEL].try_cast("string") == checksum
        )
    parsed_df = df.withColumn(
        name,
        evaluate_once(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
    )
    return parsed_df.withColumn(name, F.when(is_valid, F.get(items, 1)))


def _get_field_value(index: int, field_type: str) -> Column:
    cast_variant = json_string if field_type == "string" else json_number
    return F.coalesce(f"_plain.m{index}", cast_variant(F.col(f"_variants.m{index}")))


def _parse_decimal(number: Column, raw_json: Column, field: JsonField) -> Column:
    """Convert to a decimal, rounding half up. Reparse the JSON when a double is not precise enough."""
    decimal_type = DataType.fromDDL(field.kind)
    units = F.abs(number) * 10.0**decimal_type.scale
    is_ambiguous = (F.abs(units % 1 - 0.5) <= units * 1e-15) & (
        units < 10.0 ** (decimal_type.precision + 1)
    )
    exact_value = F.from_json(raw_json, StructType().add(field.name, decimal_type))[
        field.name
    ]
    return F.when(is_ambiguous, exact_value).otherwise(number.try_cast(decimal_type))
