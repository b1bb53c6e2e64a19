"""Column expressions over message payloads (JSON text or VARIANT).

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 local date and time ('T' or a blank between them), optional
# fractional seconds and an optional trailing offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"

# JSON types a message id may have to count as an integer.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_json_object(text: Column, parsed: Column) -> Column:
    """TRUE when ``text`` is valid JSON whose top level is an object."""
    return parsed.isNotNull() & F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def field(v: Column, path: str, type_: str = "string") -> Column:
    """A payload field as ``type_``; NULL when absent or JSON null.

    ``path`` is a JSON path such as ``$.media._``.
    """
    return F.try_variant_get(v, path, type_)


def field_json(v: Column, path: str) -> Column:
    """A payload field kept as VARIANT (a nested document)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """Type name of a payload field: BIGINT, STRING, OBJECT<...>, VOID for null, NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def message_id(v: Column) -> Column:
    """The payload id as BIGINT when it is a JSON integer or a string of decimal digits, else NULL.

    The id is read as text first, because reading ``1.5`` as an integer would
    silently truncate it.
    """
    t = json_type(v, "$.id")
    s = field(v, "$.id", "string")
    ok = t.isin(*_INTEGER_TYPES) | ((t == "STRING") & s.rlike(r"^[0-9]+$"))
    return F.when(ok, s.try_cast("bigint"))


def message_date(v: Column) -> Column:
    """The payload date as a zoneless timestamp.

    'T' or a blank may separate date and time, fractional seconds are kept and a
    trailing offset is dropped, not applied.  Absent or null gives NULL; any
    other text fails the query.
    """
    s = field(v, "$.date", "string")
    ok = s.rlike(ISO_DATE_TIME)
    local = F.regexp_replace(s, r"(Z|[+-]\d{2}:\d{2})$", "")
    parsed = F.regexp_replace(local, " ", "T").try_cast("timestamp_ntz")
    return (F.when(s.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(ok & parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("unparsable message date: "), s)).cast("timestamp_ntz")))


def message_text(v: Column) -> Column:
    """The payload text; JSON null or absent gives NULL, '' stays ''."""
    return field(v, "$.message", "string")


def media_tag(v: Column) -> Column:
    """The '_' type tag of the payload's media object, NULL without one."""
    return field(v, "$.media._", "string")


def has_image(v: Column) -> Column:
    """TRUE exactly when the media tag contains 'Photo' (case-sensitive); never NULL."""
    return F.coalesce(media_tag(v).contains("Photo"), F.lit(False))


def has_photo_field(v: Column) -> Column:
    """TRUE when the payload's media object carries a ``photo`` field (even JSON null)."""
    return F.coalesce(F.try_variant_get(v, "$.media.photo", "variant").isNotNull(), F.lit(False))


def integer_field(v: Column, path: str) -> Column:
    """An integer payload field as BIGINT; NULL when absent, null or not an integer."""
    t = json_type(v, path)
    return F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))


def json_kind(type_name: Column) -> Column:
    """Map a variant type name to its JSON type: array, boolean, number, object, string or null."""
    return (F.when(type_name.startswith("OBJECT"), F.lit("object"))
            .when(type_name.startswith("ARRAY"), F.lit("array"))
            .when(type_name == "BOOLEAN", F.lit("boolean"))
            .when(type_name == "STRING", F.lit("string"))
            .when(type_name == "VOID", F.lit("null"))
            .when(type_name.isNotNull(), F.lit("number")))


def message_date_or_null(v: Column) -> Column:
    """Like :func:`message_date`, but NULL instead of an error for a malformed date."""
    s = field(v, "$.date", "string")
    local = F.regexp_replace(s, r"(Z|[+-]\d{2}:\d{2})$", "")
    return F.when(s.rlike(ISO_DATE_TIME), F.regexp_replace(local, " ", "T").try_cast("timestamp_ntz"))
