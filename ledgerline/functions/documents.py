"""Strict JSON parsing on top of Spark's variant type.

``from_json`` is too lenient for audited data: it accepts trailing content and coerces numbers to strings.
These functions return null for an invalid document, or for a field that does not have the requested JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import find_all
from ledgerline.functions.values import evaluate_once

# Options for to_json and from_json, which truncate timestamps to milliseconds by default.
MICROSECOND_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Options for from_json, which by default rejects strings over 20 million characters and numbers over 1,000 characters.
UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
ALWAYS_ALLOWED_LENGTH = 1_000
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# A Unicode noncharacter: reserved for internal use, so it should not appear in input data.
NUMBER_SENTINEL = "\ufdd0"


def parse_document(text: Column) -> Column:
    """Parse text as a variant. Return null unless it is exactly one valid JSON value that fits in a variant.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in an object that
    ends with the text's checksum, which the parser reaches only if nothing else follows the value. Input that may
    have been rejected for exceeding the string or number length limits is reparsed without those limits.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"values":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )

    def unwrap_variant(parsed: Column) -> Column:
        is_complete = F.try_variant_get(parsed, "$.seal", "bigint") == checksum
        return F.when(
            is_complete & field(parsed, "$.values[1]").isNull(),
            field(parsed, "$.values[0]"),
        )

    def unwrap_struct(parsed: Column) -> Column:
        is_complete = parsed["fault"].isNull() & (parsed["seal"] == checksum)
        return F.when(
            is_complete & (F.size(parsed["values"]) == 1), parsed["values"][0]
        )

    reparsed = F.from_json(
        wrapped,
        "values array<variant>, seal bigint, fault string",
        UNLIMITED_LENGTH_OPTIONS | STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        evaluate_once(F.try_parse_json(wrapped), unwrap_variant),
        F.when(
            F.octet_length(text) > ALWAYS_ALLOWED_LENGTH,
            evaluate_once(reparsed, unwrap_struct),
        ),
    )


def merge_concatenated_arrays(text: Column) -> Column:
    """Merge concatenated JSON arrays into a single array."""
    return F.replace(text, F.lit("]["), F.lit(","))


def quote_numbers(text: Column) -> Column:
    """Convert JSON numbers to sentinel-prefixed strings so that parsing preserves their original formatting.

    Valid JSON stays valid and invalid JSON stays invalid. Read the parsed result with :func:`raw_text_at`
    and :func:`raw_number_at`.
    """
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|{STRING_TOKEN})*+)((?>{NUMBER_TOKEN}))(?!\s*+:)'
    )
    return F.regexp_replace(text, next_number_pattern, f'$1"{NUMBER_SENTINEL}$2"')


def unmarked(text: Column) -> Column:
    """Strip the sentinel prefix added by :func:`quote_numbers`."""
    return F.ltrim(text, F.lit(NUMBER_SENTINEL))


def as_written(text: Column) -> Column:
    """Undo :func:`quote_numbers` on a value's text, restoring all original number literals."""
    return F.regexp_replace(unmarked(text), f'"{NUMBER_SENTINEL}([^"]*)"', "$1")


def raw_text_at(document: Column, path: str) -> Column:
    """Return the value at ``path`` as a string (JSON for objects and arrays), preserving number formatting."""
    return as_written(F.try_variant_get(document, path, "string"))


def raw_number_at(document: Column, path: str) -> Column:
    """Return the original text of the number at ``path``, or null if the value is not a number."""
    text = F.try_variant_get(document, path, "string")
    return F.when(text.startswith(NUMBER_SENTINEL), unmarked(text))


def field(document: Column, path: str) -> Column:
    """Return the variant at ``path``. It is SQL null only if the path is missing; a JSON null counts as a value."""
    return document if path == "$" else F.try_variant_get(document, path, "variant")


def elements(document: Column, path: str = "$") -> Column:
    """Return the value at ``path`` as an array of variants, or null if it is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def members(document: Column, path: str = "$") -> Column:
    """Return the value at ``path`` as a map of variants, or null if it is not an object."""
    return F.try_variant_get(document, path, "map<string,variant>")


def is_object(document: Column) -> Column:
    """Check whether a variant is a JSON object. Only objects can be cast to a struct, even if they lack its field."""
    return F.try_variant_get(document, "$", "struct<_: variant>").isNotNull()


def text_at(document: Column, path: str = "$") -> Column:
    return _extract_typed_value(document, path, "string", "STR")


def integer_at(document: Column, path: str = "$", data_type: str = "bigint") -> Column:
    """Return the number at ``path`` if it has no fraction or exponent and fits ``data_type``."""
    return _extract_typed_value(document, path, data_type, "BIG")


def number_at(document: Column, path: str = "$", data_type: str = "double") -> Column:
    """Return any JSON number at ``path``. An integral ``data_type`` truncates the fraction."""
    return _extract_typed_value(document, path, data_type, "BIG", "DEC", "DOU")


def is_json_container(text: Column) -> Column:
    """Check whether JSON text is an object or an array, assuming it is valid."""
    return text.rlike(r"\A\s*[\[{]")


def tokens(text: Column) -> Column:
    """Tokenise valid JSON into its raw keys (including the colon) and scalar values, in source order."""
    return find_all(text, rf"{STRING_TOKEN}(?:\s*+:)?|{NUMBER_TOKEN}|true|false|null")


def decode_string(token: Column) -> Column:
    """Unquote and unescape a string or key returned by :func:`tokens`."""
    body = F.regexp_extract(token, r'(?s)\A"(.*)"', 1)
    decoded = F.get(
        F.from_json(
            F.concat(F.lit('["'), body, F.lit('"]')),
            "array<string>",
            UNLIMITED_LENGTH_OPTIONS,
        ),
        0,
    )
    return F.when(token.contains("\\"), decoded).otherwise(body)


def _extract_typed_value(
    document: Column, path: str, data_type: str, *type_prefixes: str
) -> Column:
    """Return the value at ``path`` if its variant type name starts with one of the three-letter ``type_prefixes``."""
    actual_prefix = F.substring(F.schema_of_variant(field(document, path)), 1, 3)
    return F.when(
        actual_prefix.isin(*type_prefixes), F.try_variant_get(document, path, data_type)
    )
