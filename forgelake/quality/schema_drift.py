"""Schema drift detection: inventory the raw event fields to find additions, removals and type changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.strict_json import (
    is_json,
    json_kind,
    starts_with_object,
    typed_value,
)
from forgelake.functions.times import archive_hour_number, file_hour_columns, hour_start
from forgelake.session import scoped_settings
from forgelake.storage.scratch import materialize, scratch_folder

_MEMBERS_SCHEMA = "map<string, variant>"

# Duplicate keys are valid JSON. The last value is used, consistent with ingestion.
_PARSE_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def field_inventory(lines: DataFrame) -> DataFrame:
    """Return the line count, share, and first and last hour for each event type, field and JSON type.

    Covers top-level keys and keys nested one level deep, which are named `parent.key`.
    """
    members = F.map_entries(F.parse_json("example").cast(_MEMBERS_SCHEMA))
    fields = F.array_distinct(F.flatten(F.transform(members, _flatten_member)))
    group_keys = ["event_type", "field", "json_kind"]
    with scoped_settings(lines.sparkSession, _PARSE_SETTINGS), scratch_folder(
        lines.sparkSession
    ) as scratch:
        schema_counts = materialize(_count_by_structure(lines), scratch)
        totals = schema_counts.groupBy(F.col("event_type").alias("of_type")).agg(
            F.sum("lines").alias("type_lines")
        )
        inventory = (
            schema_counts.join(totals, F.col("event_type").eqNullSafe(F.col("of_type")))
            .select("*", F.inline(fields))
            .groupBy(group_keys)
            .agg(
                F.sum("lines").alias("line_count"),
                (F.sum("lines") / F.max("type_lines")).alias("share"),
                hour_start(F.min("first")).alias("first_hour"),
                hour_start(F.max("last")).alias("last_hour"),
            )
        )
        return materialize(inventory)


def _count_by_structure(lines: DataFrame) -> DataFrame:
    """Count JSON object lines by event type and schema. Lines in a group have the same fields as its `example`."""
    json_objects = lines.filter(starts_with_object("line") & is_json("line")).select(
        "line",
        archive_hour_number(*file_hour_columns()).alias("hour_number"),
        F.explode(F.array(F.try_parse_json("line"))).alias("document"),
    )
    event_type = typed_value(
        F.try_variant_get("document", "$.type", "variant"), "string"
    )
    return (
        json_objects.filter(F.isnotnull("document"))
        .groupBy(
            event_type.alias("event_type"),
            F.md5(F.schema_of_variant("document")).alias("shape"),
        )
        .agg(
            F.first("line").alias("example"),
            F.count("*").alias("lines"),
            F.min("hour_number").alias("first"),
            F.max("hour_number").alias("last"),
        )
    )


def _flatten_member(member: Column) -> Column:
    def build_field(name: Column, value: Column) -> Column:
        return F.struct(
            name.alias("field"),
            F.coalesce(json_kind(value), F.lit("null")).alias("json_kind"),
        )

    nested_fields = F.transform(
        F.map_entries(member["value"].try_cast(_MEMBERS_SCHEMA)),
        lambda child: build_field(
            F.concat(member["key"], F.lit("."), child["key"]), child["value"]
        ),
    )
    return F.array_append(
        F.coalesce(nested_fields, F.array()),
        build_field(member["key"], member["value"]),
    )
