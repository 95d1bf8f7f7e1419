"""Column expressions for strict JSON documents.

A record counts as a document only when its text is exactly one standard JSON
object: double-quoted strings, no NaN or Infinity, no byte-order mark, nothing
but JSON white space (space, tab, CR, LF) around it. Spark's own parsers are
looser (they stop after the first value and ignore what follows), so validity
combines three JVM-side checks:

1. ``try_parse_json`` accepts the text as standard JSON (it rejects single
   quotes, NaN, control characters in strings and a byte-order mark);
2. the first non-blank character opens an object;
3. ``json_array_length`` of ``[text]`` is 1 and of ``[text,0]`` is 2, which
   fails for any trailing text, including a stray closing bracket.

Documents are parsed once into a Variant; fields are read from it by path.
Expressions that parse must be built inside
:func:`marketflow.session.json_last_key_wins` so that a repeated key keeps its
last value instead of failing the parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space followed by the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# ISO-8601 text: a full date, then perhaps a time, its seconds, and a zone.
_ISO = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[Tt ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?"
        r"([Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z")


def decode_utf8(value: Column) -> Column:
    """Bytes decoded as UTF-8; null when null or not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def invalid_utf8(value: Column) -> Column:
    """True for non-null bytes that are not valid UTF-8."""
    return value.isNotNull() & ~F.is_valid_utf8(value)


def parse_document(raw: Column) -> Column:
    """The text parsed as a Variant, or null when it is not standard JSON."""
    return F.try_parse_json(raw)


def is_json_object(raw: Column, doc: Column) -> Column:
    """True exactly when ``raw`` is one standard JSON object and nothing else.

    ``doc`` must be :func:`parse_document` of ``raw``.
    """
    whole = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]")))
    with_tail = F.json_array_length(F.concat(F.lit("["), raw, F.lit(",0]")))
    return F.coalesce(
        raw.rlike(_OBJECT_START) & doc.isNotNull() & (whole == 1) & (with_tail == 2),
        F.lit(False))


def json_path(*keys: str) -> str:
    """A Variant path selecting nested object keys."""
    parts = []
    for key in keys:
        parts.append("['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def field(doc: Column, *keys: str) -> Column:
    """The Variant at a key path; SQL null when a key is missing."""
    return F.variant_get(doc, json_path(*keys), "variant")


def field_type(doc: Column, *keys: str) -> Column:
    """Spark's name for the JSON type at a path: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (JSON null), ARRAY<...> or OBJECT<...>."""
    return F.schema_of_variant(field(doc, *keys))


def has_key(doc: Column, *keys: str) -> Column:
    """True when the key path exists, whatever its value, null included."""
    return field(doc, *keys).isNotNull()


def string_field(doc: Column, *keys: str) -> Column:
    """The value at a path when it is a JSON string, else null."""
    return F.when(field_type(doc, *keys) == "STRING",
                  F.variant_get(doc, json_path(*keys), "string"))


def json_text_field(doc: Column, *keys: str) -> Column:
    """A string value as is, any other non-null value as its JSON text."""
    kind = field_type(doc, *keys)
    return (F.when(kind == "STRING", F.variant_get(doc, json_path(*keys), "string"))
            .when(kind.isNotNull() & (kind != "VOID"), F.to_json(field(doc, *keys))))


def number_field(doc: Column, *keys: str, data_type: str = "decimal(18,2)") -> Column:
    """The value at a path when it is a JSON number, cast to ``data_type``."""
    kind = field_type(doc, *keys)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(doc, json_path(*keys), data_type))


def integer_field(doc: Column, *keys: str) -> Column:
    """The value at a path when it is a JSON integer that fits a BIGINT."""
    return F.when(field_type(doc, *keys) == "BIGINT",
                  F.try_variant_get(doc, json_path(*keys), "bigint"))


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp, read as UTC when it names no zone;
    null when unparseable."""
    part = lambda i, default: F.coalesce(F.nullif(F.regexp_extract(text, _ISO, i), F.lit("")), F.lit(default))
    whole = F.concat(part(1, ""), F.lit("T"), part(2, "00:00"), part(3, ":00"), part(4, "Z"))
    return F.when(text.rlike(_ISO), whole.try_cast("timestamp"))


def canonical_json(doc: Column) -> Column:
    """The document as one line of JSON, every field kept, a repeated key once."""
    return F.to_json(doc)


# A string, or a number written with a fraction or an exponent.
_STRING_OR_NUMBER = r'"(?:[^"\\]|\\.)*+"|-?[0-9]+(?:\.[0-9]+(?:[Ee][+-]?[0-9]+)?|[Ee][+-]?[0-9]+)'


# Up to 15 significant digits, which a double keeps.
_FEW_DIGITS = r"^-?[0.]*(?:[0-9]\.?){0,15}(?:[Ee].*)?\z"


def _same_spelling(token: Column) -> Column:
    """One spelling for equal numbers; strings, and fractions of too many digits to compare, stay as they are."""
    number, whole = token.try_cast("double"), token.try_cast("decimal(38,0)")
    return F.when(token.startswith('"'), token).when(whole.cast("double") == number, whole.cast("string"))\
        .otherwise(F.when(token.rlike(_FEW_DIGITS), number.cast("string")).otherwise(token))


def same_numbers(canonical: Column) -> Column:
    """Canonical JSON with equal numbers in one spelling, so that ``100``, ``100.0`` and ``1e2``, or ``0.00001`` and
    ``1e-5``, are equal; strings stay as they are."""
    between = F.split(canonical, _STRING_OR_NUMBER, -1)
    tokens = F.regexp_extract_all(canonical, F.lit(_STRING_OR_NUMBER), F.lit(0))
    return F.array_join(F.zip_with(between, tokens, lambda text, token: F.concat(
        text, F.coalesce(_same_spelling(token), F.lit("")))), "")


def one_line_json(raw: Column, doc: Column) -> Column:
    """The document as one line of JSON with every value as it was written.

    Only a document with a repeated key is written anew, to keep the last value.
    Build this outside :func:`marketflow.session.json_last_key_wins`: a strict
    parse tells whether a key repeats.
    """
    return F.when(F.try_parse_json(raw).isNotNull(), F.regexp_replace(raw, r"[\r\n]+", " "))\
        .otherwise(canonical_json(doc))
