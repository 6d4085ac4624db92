"""Feed audits: schema inference, schema drift detection and quarantine of invalid lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.plans.reviews.feeds import BUSINESS, REVIEW, get_rejected_lines
from martwright.sources.json_lines import (
    STRICT_OPTIONS,
    STRING_BODY_PATTERN,
    TEXT_COLUMN,
    blank_string_values,
    parse_lines,
)
from martwright.sources.workspace import materialize

# Captures field names and the quotes of string values. The rest of a match does not affect a line's JSON structure.
_CONTENT_PATTERN = (
    rf'("{STRING_BODY_PATTERN}"\s*+:)|("){STRING_BODY_PATTERN}(")|[\d\s-]++'
)
# Tokens of a JSON skeleton: a field name with its value's type marker, any other string, or a bracket.
_TOKEN_PATTERN = rf'"{STRING_BODY_PATTERN}"(?:\s*+:(?:""|[\[{{tfn.eE])?)?|[\[\]{{}}]'
# The last character of a field token, by data type. Digits are stripped, so an integer's token ends with the colon.
_TYPE_MARKERS = {
    "string": '"',
    "struct": "{",
    "array": "[",
    "boolean": "tf",
    "bigint": ":",
    "double": ".eE",
}


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()
    )


def _parse_json_objects(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return parse_lines(_union_feeds(feeds), {}).filter("is_object")


def _with_entries(objects_df: DataFrame) -> DataFrame:
    """Add top-level fields as key-value ``entries``, with string values blanked. Duplicate keys keep the last value."""
    fields = F.from_json(
        blank_string_values(F.col(TEXT_COLUMN)), "map<string,string>", STRICT_OPTIONS
    )
    parsed_df = objects_df.withColumn("entries", F.map_entries(fields))
    entries = F.col("entries")
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(keys, index + 2, F.size(entries)), entry["key"]
        )

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(entries)
    return parsed_df.withColumn(
        "entries",
        F.when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        ),
    )


def _infer_data_type(value: Column) -> Column:
    """Infer the data type of a JSON value whose strings have been blanked. Return null for a JSON null."""
    return (
        F.when(value == "", "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "bigint")
        .when(value.isNotNull(), "double")
    )


def _common_type(type_column: str) -> Column:
    """Return the common supertype of a group's non-null types, or null if there are none."""
    min_type = F.min(type_column)
    max_type = F.max(type_column)
    all_numeric = F.bool_and(F.col(type_column).isin("bigint", "double"))
    return (
        F.when(min_type.eqNullSafe(max_type), min_type)
        .when(all_numeric, "double")
        .otherwise("string")
    )


def _extract_fields(skeleton: Column) -> Column:
    """Extract the ``path`` and ``data_type`` of every field outside arrays in one pass over a JSON skeleton.

    A stack tracks the names of the enclosing objects, with a null for an array and for anything nested in one.
    """

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["stack"]
        fields = state["found"]
        marker = token["sign"]
        name = F.when(F.size(F.array_compact(stack)) == F.size(stack), token["name"])
        path = F.concat(stack, F.array(name))
        data_type = F.coalesce(
            *(
                F.when(marker.isin(*markers), type_name)
                for type_name, markers in _TYPE_MARKERS.items()
            )
        )
        # Keep only the last value of a duplicate key.
        other_fields = F.filter(
            fields, lambda field: F.slice(field["path"], 1, F.size(path)) != path
        )
        retained_fields = F.when(
            F.array_contains(fields["path"], path), other_fields
        ).otherwise(fields)
        field = F.struct(path.alias("path"), data_type.alias("data_type"))
        return F.struct(
            F.when(
                marker.isin("{", "["),
                F.concat(stack, F.array(F.when(marker == "{", name))),
            )
            .when(marker.isin("}", "]"), F.slice(stack, 1, F.size(stack) - 1))
            .otherwise(stack)
            .alias("stack"),
            F.when(name.isNotNull(), F.concat(retained_fields, F.array(field)))
            .otherwise(fields)
            .alias("found"),
        )

    def parse_token(token: Column) -> Column:
        name_json = F.concat(
            F.lit("["),
            F.regexp_extract(token, f'\\A"{STRING_BODY_PATTERN}"', 0),
            F.lit("]"),
        )
        name = F.get(F.from_json(name_json, "array<string>"), 0)
        return F.struct(name.alias("name"), F.substring(token, -1, 1).alias("sign"))

    object_body = F.substr(skeleton, F.lit(2), F.length(skeleton) - 2)
    tokens = F.transform(
        F.regexp_extract_all(object_body, F.lit(_TOKEN_PATTERN), 0), parse_token
    )
    state_type = "struct<stack: array<string>, found: array<struct<path: array<string>, data_type: string>>>"
    return F.aggregate(
        tokens, F.struct(F.array(), F.array()).cast(state_type), consume_token
    )["found"]


def build_schema_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return every dotted field path in each feed with its inferred data type.

    Lines are reduced to JSON skeletons and each distinct skeleton is parsed once, so nesting needs no extra pass.
    """
    skeletons_df = (
        _parse_json_objects(feeds)
        .select(
            "feed",
            F.regexp_replace(TEXT_COLUMN, _CONTENT_PATTERN, "$1$2$3").alias("shape"),
        )
        .distinct()
    )
    # A plain ``inline`` would make Spark first filter out skeletons without fields, parsing each one twice.
    fields_df = skeletons_df.select(
        "feed", F.inline_outer(_extract_fields(F.col("shape")))
    ).dropna(subset="path")
    types_df = materialize(
        fields_df.groupBy("feed", "path").agg(
            _common_type("data_type").alias("data_type")
        )
    )

    ancestor_paths = F.transform("path", lambda _, depth: F.slice("path", 1, depth))
    leaves_df = types_df.filter("data_type <> 'struct'").select(
        "feed", F.col("path").alias("above")
    )
    leaf_descendants_df = types_df.select(
        "feed", "path", F.explode(ancestor_paths).alias("above")
    ).join(leaves_df, ["feed", "above"])
    # A field name that contains a dot can collide with a nested path at another depth.
    return (
        types_df.join(leaf_descendants_df, ["feed", "path"], "left_anti")
        .groupBy("feed", F.array_join("path", ".").alias("field_path"))
        .agg(F.coalesce(_common_type("data_type"), F.lit("string")).alias("data_type"))
    )


def detect_schema_drift(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count lines per delivery, top-level field and JSON type, and flag new field and type combinations."""
    data_type = _infer_data_type(F.col("entry.value"))
    json_kind = (
        F.when(data_type.isin("bigint", "double"), "number")
        .when(data_type == "struct", "object")
        .otherwise(F.coalesce(data_type, F.lit("null")))
    )
    delivery_keys = ["feed", "delivered_on"]
    fields_df = _with_entries(_parse_json_objects(feeds)).select(
        *delivery_keys, F.posexplode_outer("entries").alias("index", "entry")
    )
    # Counting each line at its first field gives the line count per delivery without parsing the JSON again.
    counts_df = materialize(
        fields_df.groupBy(
            *delivery_keys,
            F.col("entry.key").alias("field_name"),
            json_kind.alias("json_kind"),
        ).agg(
            F.count("*").alias("line_count"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("first_of"),
        )
    )
    totals_df = counts_df.groupBy(*delivery_keys).agg(F.sum("first_of").alias("lines"))
    first_delivery = F.min("delivered_on").over(
        Window.partitionBy("feed", "field_name", "json_kind")
    )
    return (
        counts_df.filter(F.col("field_name").isNotNull())
        .join(totals_df, delivery_keys)
        .select(
            *delivery_keys,
            "field_name",
            "json_kind",
            "line_count",
            (F.col("line_count") / F.col("lines")).alias("line_share"),
            (F.col("delivered_on") == first_delivery).alias("is_new"),
        )
    )


def quarantine_invalid_lines(
    business_lines_df: DataFrame, review_lines_df: DataFrame, output_path: str
) -> DataFrame:
    """Write unparseable and incomplete lines to ``output_path`` and return its contents.

    The output is partitioned by feed and delivery date. Dynamic partition overwrite preserves existing
    partitions that this run does not write to.
    """
    rejected_df = _union_feeds(
        {
            BUSINESS.name: get_rejected_lines(BUSINESS.parse(business_lines_df)),
            REVIEW.name: get_rejected_lines(REVIEW.parse(review_lines_df)),
        }
    )
    partition_columns = ["feed", "delivered_on"]
    writer = rejected_df.hint("rebalance", *partition_columns).write.option(
        "partitionOverwriteMode", "DYNAMIC"
    )
    writer.parquet(output_path, mode="overwrite", partitionBy=partition_columns)
    return (
        rejected_df.sparkSession.read.schema(rejected_df.schema)
        .parquet(output_path)
        .select(*rejected_df.columns)
    )
