"""Strict parsing of JSON lines with Spark's built-in parser.

`from_json` stops after the first value, so it accepts trailing text and concatenated objects. Each line is
therefore wrapped in an array between two sentinel markers, which are parsed as the first and third elements
only if the line is exactly one value.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName, to_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that input lines cannot spoof it.
_MARKER = f"_{secrets.token_hex(8)}"


def is_json(line: ColumnOrName) -> Column:
    """Return true if `line` is exactly one strict JSON value, ignoring whitespace."""
    values = F.from_json(
        F.concat(F.lit(f'["{_MARKER}",'), line, F.lit(f',"{_MARKER}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(F.slice(values, 3, 2) == F.array(F.lit(_MARKER)), F.lit(False))


def starts_with_object(line: ColumnOrName) -> Column:
    return to_column(line).rlike(r"\A\s*\{")


def with_parsed_document(lines: DataFrame, schema: str) -> DataFrame:
    """Parse the `line` column once, adding a `document` struct with the given `schema` and a `conforms` flag.

    `conforms` is true if the line is exactly one object whose values all match the schema. In a non-conforming
    object, the mismatched values are null.
    """
    marker = f'{{"{_MARKER}":true}}'
    wrapped = F.concat(F.lit(f'{{"values":[{marker},'), "line", F.lit(f",{marker}]}}"))
    envelope_schema = (
        f"values array<struct<{schema}, {_MARKER} boolean>>, misfit string"
    )
    parsed = F.from_json(
        wrapped,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )
    values = F.col("envelope.values")
    document = F.get(values, 1)
    is_single_value = (
        (F.array_size(values) == 3)
        & F.get(values, 0)[_MARKER]
        & F.get(values, 2)[_MARKER]
    )
    conforms = is_single_value & document.isNotNull() & F.isnull("envelope.misfit")
    # Wrap the parse in explode so it runs once; the optimizer would inline a plain column into every filter.
    return (
        lines.withColumn("envelope", F.explode(F.array(parsed)))
        .withColumns(
            {"document": document, "conforms": F.coalesce(conforms, F.lit(False))}
        )
        .drop("envelope")
    )


def parse_object_entries(path: str, schema: str) -> Column:
    """The entries of an array in `document`, declared `array<string>`, as structs of `schema`; null unless objects.

    Each entry is parsed on its own, so that a scalar or a repeated key in one costs nothing of the others.
    """
    # In array<string>, a string that contains a JSON object is indistinguishable from the object. Such lines are rare.
    no_quoted_object = ~F.col("line").rlike(r'[\[,]\s*+"[\s\\{]')
    raw_json = F.get_json_object("line", f"$.{path}")
    entries = F.col(f"document.{path}")
    objects = F.when(no_quoted_object, entries).otherwise(
        F.transform(entries, lambda entry: F.when(raw_json.contains(entry), entry))
    )
    return F.transform(
        objects,
        lambda entry: F.when(
            starts_with_object(entry), F.from_json(entry, schema, _STRICT_JSON_OPTIONS)
        ),
    )


def json_kind(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null or number. SQL NULL for a missing value."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    json_types = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.create_map(
        *[F.lit(type_name) for pair in json_types.items() for type_name in pair]
    )
    return F.when(
        to_column(value).isNotNull(), F.coalesce(type_map[spark_type], F.lit("number"))
    )


def typed_value(value: ColumnOrName, spark_type: str) -> Column:
    """Extract a variant as `string`, `bigint` or `boolean` without coercion. Return null on a type mismatch."""
    return F.when(
        F.schema_of_variant(value) == spark_type.upper(),
        to_column(value).cast(spark_type),
    )
