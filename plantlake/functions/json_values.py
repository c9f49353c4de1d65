"""Strict JSON parsing, one nesting level at a time, so a malformed value does not affect others.

``from_json`` can coerce any value to a string, making 5 and "5" indistinguishable. Where that
matters, the text is also parsed as a variant to get its type. Values are never read from the
variant, because it corrupts text unless the JVM's default charset is UTF-8.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlake.functions.measures import pushdown_barrier
from plantlake.functions.times import readable_date, readable_time

_CORRUPT_RECORD_COLUMN = "_fault"
# The sentinel is random so that input data cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches a JSON array, object, number or boolean that has been coerced to a string.
_LITERAL_PATTERN = r"^(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*)\z)"

_STRING_PARSERS = {"date": readable_date, "timestamp": readable_time}


def parse_strict_json(text: Column | str, ddl: str) -> Column:
    """Parse JSON text with the given DDL schema, disabling Spark's non-standard extensions."""
    return F.from_json(text, ddl, _STRICT_JSON_OPTIONS)


def is_json_string(variant: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return F.schema_of_variant(variant).eqNullSafe("STRING")


def _whole(text: Column, key: str, ddl: str) -> Column:
    """Extract a top-level field; null unless it matches ``ddl`` and ``text`` is exactly one object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text
    is parsed as the first element of an array whose second element must be the end sentinel.
    """
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(f',{{"_end_of_text":"{_END_SENTINEL}"}}]}}')
    )
    schema = f"pair array<struct<{key}: {ddl}, _end_of_text: string>>, {_CORRUPT_RECORD_COLUMN} string"

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            F.get(parsed["pair"], 1)["_end_of_text"] == _END_SENTINEL
        )
        return F.when(is_valid, parsed["pair"][0][key])

    # Binding the parsed value to a lambda variable keeps the optimizer from parsing twice.
    return F.transform(F.array(parse_strict_json(wrapped, schema)), extract_if_valid)[0]


def _may_contain_quoted_object(text: Column) -> Column:
    """Check whether the JSON may contain a string starting with a literal or escaped brace."""
    return text.contains('"{') | text.contains(r'"\u007')


def _null_if_string(value: Column, kind: Column) -> Column:
    return F.when(~is_json_string(kind), value)


def extract_array(text: Column, parent: str, key: str) -> Column:
    """Return the elements of the array at ``parent.key`` as strings, or null if there is none."""
    elements = _whole(text, parent, f"struct<{key}: array<string>>")[key]
    variants = parse_strict_json(text, f"{parent} struct<{key}: array<variant>>")[
        parent
    ][key]
    type_checked = F.zip_with(elements, variants, _null_if_string)
    return F.when(_may_contain_quoted_object(text), type_checked).otherwise(elements)


def extract_arrays(text: Column, parent: str) -> Column:
    """Like ``extract_array``, but return all arrays under ``parent`` as ``key``/``value`` entries.

    Types are only checked if a value is not an array, or a string could be mistaken for an object.
    """

    def parse_entry(entry: Column, kind: Column) -> Column:
        elements = parse_strict_json(
            _null_if_string(entry["value"], kind), "array<string>"
        )
        variants = kind.try_cast("array<variant>")
        return entry.withField("value", F.zip_with(elements, variants, _null_if_string))

    fast_path = F.map_entries(_whole(text, parent, "map<string, array<string>>"))
    type_checked = F.zip_with(
        F.map_entries(_whole(text, parent, "map<string, string>")),
        F.map_values(parse_strict_json(text, f"{parent} map<string, variant>")[parent]),
        parse_entry,
    )
    return F.coalesce(
        F.when(~_may_contain_quoted_object(text), fast_path), type_checked
    )


def is_object(element: Column) -> Column:
    """Check whether an element from ``extract_array`` or ``extract_arrays`` is a JSON object."""
    return element.startswith("{")


def extract_fields(record: Column) -> Column:
    """Return the ``name``, ``value`` (as a string) and ``kind`` of each field in a JSON object.

    ``kind`` is bigint, double, boolean, string, or json for arrays and objects; null for nulls.
    """

    def describe_field(entry: Column, variant: Column) -> Column:
        value = entry["value"]
        dtype = (
            F.when(is_json_string(variant), "string")
            .when(value.rlike(r"^[\[{]"), "json")
            .when(value.isin("true", "false"), "boolean")
            .when(
                value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
                "bigint",
            )
            .when(value.isNotNull(), "double")
        )
        return F.struct(
            entry["key"].alias("name"), value.alias("value"), dtype.alias("kind")
        )

    entries = F.map_entries(parse_strict_json(record, "map<string, string>"))
    return F.zip_with(
        entries,
        F.map_values(parse_strict_json(record, "map<string, variant>")),
        describe_field,
    )


def flatten_json_column(
    df: DataFrame, json_col: str, schema: Mapping[str, str]
) -> DataFrame:
    """Replace a JSON object column with one column per field. Type mismatches become null."""

    def parse_field(name: str, dtype: str) -> Column:
        field_path = f"_fields.{name}"
        if dtype in _STRING_PARSERS:
            return _STRING_PARSERS[dtype](field_path)
        if dtype != "string":
            return F.col(field_path)
        json_type = f"schema_of_variant(from_json({json_col}, '{name} variant').{name})"
        type_mismatch = (
            f"{field_path} RLIKE r'{_LITERAL_PATTERN}' AND NOT {json_type} <=> 'STRING'"
        )
        return F.expr(
            f"if({field_path} IS NULL OR {type_mismatch}, NULL, {field_path})"
        )

    raw_schema = {
        name: "string" if dtype in _STRING_PARSERS else dtype
        for name, dtype in schema.items()
    }
    fields = parse_strict_json(
        json_col, ", ".join(f"{name} {dtype}" for name, dtype in raw_schema.items())
    )
    return df.withColumn("_fields", pushdown_barrier(fields)).select(
        *df.drop(json_col).columns,
        *(parse_field(name, dtype).alias(name) for name, dtype in schema.items()),
    )
