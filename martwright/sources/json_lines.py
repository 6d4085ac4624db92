"""Read and write raw JSON Lines files, and parse them strictly against a declared schema.

Spark's built-in JSON reader is too lenient to separate valid lines from malformed ones. It accepts trailing text
and single quotes, expands a top-level array into multiple rows, reports a type mismatch the same way as a
truncated line, and reformats numbers that it reads as strings.

Each line is therefore parsed as the first element of an array whose second element is a random marker. The marker
stays in that position only if the line is exactly one JSON value: extra values shift it to a later index, and a
line that closes the array leaves the marker outside it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from martwright.functions.dates import strict_utc_time
from martwright.sources.workspace import fresh_name

TEXT_COLUMN = "json_text"
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# JSON keys are case-sensitive, and an object may contain duplicate keys.
ALL_FIELDS_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches every string, but captures its content only if it is a field name.
_STRING_PATTERN = rf'"(?:({STRING_BODY_PATTERN})(?="\s*+:)|{STRING_BODY_PATTERN})"'
# Captures the text between the previous match and the next numeric or boolean value, then the value itself.
_NEXT_LITERAL_PATTERN = (
    rf'\G((?:[^"\dtf-]++|"{STRING_BODY_PATTERN}")*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false)(?!\s*+:)"
)
_LITERAL_MARKER = fresh_name("mark")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Overwrite a folder with text files containing one ``json_text`` value per line."""
    # JSON treats a carriage return exactly like a line feed, so substituting it keeps the value on one line.
    single_line = F.replace(F.col(TEXT_COLUMN), F.lit("\n"), F.lit("\r"))
    lines.select(single_line).write.mode("overwrite").text(folder, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into a ``json_text`` column, including blank and malformed lines."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", TEXT_COLUMN)


def is_blank(text: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return text.rlike(r"\A[ \t]*\z")


def blank_string_values(text: Column) -> Column:
    """Empty the string values in valid JSON so that each value's type can be determined from its text."""
    return F.regexp_replace(text, _STRING_PATTERN, '"$1"')


def with_parsed_object(lines: DataFrame, fields: Sequence[str], name: str) -> DataFrame:
    """Add a struct column of ``fields`` for :func:`json_text`; null unless the line is exactly one JSON object.

    Every field is read as a string, which accepts any JSON value, so only syntax errors can occur. Numbers and
    booleans are first prefixed with the marker and quoted, which preserves their original text and distinguishes
    them from strings.
    """
    array_type = ArrayType(
        StructType(
            [StructField(field, StringType()) for field in (*fields, _LITERAL_MARKER)]
        )
    )
    line = (
        F.regexp_replace(TEXT_COLUMN, _NEXT_LITERAL_PATTERN, f'$1"{_LITERAL_MARKER}$2"')
        if fields
        else F.col(TEXT_COLUMN)
    )
    parsed = F.from_json(
        F.concat(
            F.lit(f'{{"{_LITERAL_MARKER}":['),
            line,
            F.lit(f',{{"{_LITERAL_MARKER}":""}}]}}'),
        ),
        StructType().add(_LITERAL_MARKER, array_type).add("error", "string"),
        {**STRICT_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    # A generator blocks predicate pushdown. With a plain projection, each pushed filter would re-parse the line.
    lines = lines.withColumn(name, F.explode(F.array(parsed)))
    elements = F.col(name)[_LITERAL_MARKER]
    is_object = (
        F.col(name)["error"].isNull() & F.get(elements, 1)[_LITERAL_MARKER].isNotNull()
    )
    return lines.withColumn(name, F.when(is_object, F.get(elements, 0)))


def _extract_literal(value: Column) -> Column:
    return F.when(
        value.startswith(_LITERAL_MARKER),
        F.substr(value, F.lit(len(_LITERAL_MARKER) + 1)),
    )


def json_text(value: Column) -> Column:
    """Return the text of a field from :func:`with_parsed_object`.

    Strings are decoded. Any other value is returned as JSON with its original number formatting.
    """
    nested_json = F.when(
        value.contains(_LITERAL_MARKER),
        F.regexp_replace(value, f'"{_LITERAL_MARKER}([^"]*)"', "$1"),
    )
    return F.coalesce(_extract_literal(value), nested_json, value)


def _cast_field(value: Column, name: str, data_type: str) -> Column:
    if data_type == "string":
        return json_text(value)
    if data_type == "timestamp":
        return strict_utc_time(value)
    if data_type != "text":
        return _extract_literal(value).try_cast(data_type)
    blanked_value = F.from_json(
        blank_string_values(F.col(TEXT_COLUMN)),
        StructType().add(name, "string"),
        STRICT_OPTIONS,
    )[name]
    is_string = F.when(
        F.substring(value, 1, 1).isin("{", "["), blanked_value == ""
    ).otherwise(~value.startswith(_LITERAL_MARKER))
    return F.when(is_string, value)


def parse_lines(lines: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse JSON lines, adding ``is_object`` and one column per entry in ``field_types``.

    A field that is missing or has the wrong type is null and does not affect the others. Supported types:

    - ``string``: a decoded JSON string, or the JSON text of any other value
    - ``text``: a decoded JSON string only
    - ``double``, ``int``, ``bigint``: a JSON number of that type; quoted numbers are not accepted
    - ``timestamp``: a valid UTC timestamp string in exactly the format ``yyyy-MM-dd HH:mm:ss``
    """
    parsed = F.col("_object")
    return with_parsed_object(lines, list(field_types), "_object").select(
        *lines.columns,
        parsed.isNotNull().alias("is_object"),
        *(
            _cast_field(parsed[name], name, data_type).alias(name)
            for name, data_type in field_types.items()
        ),
    )


def _to_parquet_type(data_type: DataType) -> DataType:
    """Convert an inferred type to a Parquet-compatible type.

    Fractional types become doubles. Mixed types, nulls and empty objects have no Parquet type and become strings.
    """
    if isinstance(data_type, StructType) and data_type.fields:
        return StructType(
            [
                StructField(field.name, _to_parquet_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if isinstance(data_type, DecimalType) and data_type.scale == 0:
        return data_type
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return (
        StringType()
        if isinstance(data_type, (StructType, VariantType, NullType))
        else data_type
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer the merged schema of all lines that are exactly one JSON object, parsing each line once.

    This function and any code that uses the schema must run with ``ALL_FIELDS_SETTINGS``.
    """
    candidates_df = lines.filter(F.col(TEXT_COLUMN).rlike(r"\A\s*\{"))
    parsed_df = candidates_df.select(
        F.explode(
            F.array(
                F.try_parse_json(
                    F.concat(F.lit("["), TEXT_COLUMN, F.lit(f',"{_LITERAL_MARKER}"]'))
                )
            )
        )
    )
    objects_df = parsed_df.filter(
        F.try_variant_get("col", "$[1]", "string") == _LITERAL_MARKER
    )
    (variant_schema,) = objects_df.agg(
        F.schema_of_variant_agg(F.variant_get("col", "$[0]", "variant"))
    ).first()
    # Variant schemas use OBJECT for STRUCT. Skip backtick-quoted field names, which may contain the same word.
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    schema = _to_parquet_type(DataType.fromDDL(ddl))
    return schema if isinstance(schema, StructType) else StructType()
