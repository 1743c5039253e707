"""Decoding, parsing and encoding of campaign messages.

Parsing rules for a campaign value (UTF-8 JSON):

* field names match exactly (case matters); unknown fields are ignored;
* text fields take JSON strings, and numbers as their text; booleans, objects and
  arrays give null;
* instant fields take JSON integers only; a quoted number, a fraction or an
  out-of-range integer gives null;
* a null, empty, truncated or non-object value gives eight nulls, and so does an
  object with anything but white space after it.

Everything is a built-in Spark expression, so parsing stays inside whole-stage
code generation and runs the same on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schemas import (
    CAMPAIGN_FIELDS,
    CAMPAIGN_SCHEMA,
    CAMPAIGN_STRING_FIELDS,
    CAMPAIGN_TIME_FIELDS,
    NOTIFICATION_COLUMNS,
)

#: Spark's parser otherwise takes single quotes and bare NaN, which are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_records(df: DataFrame) -> DataFrame:
    """Cast the binary key and value of topic records to UTF-8 text, byte for byte."""
    return df.withColumn("key", F.col("key").cast("string")).withColumn(
        "value", F.col("value").cast("string")
    )


def _text(value: Column) -> Column:
    return value.cast("string")


def _objects(text: Column) -> Column:
    """The message and an empty object, parsed as one JSON array.

    Spark's parser ignores what follows a complete value. Inside an array it
    cannot: text after the object makes the array malformed or its length other than two.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(CAMPAIGN_SCHEMA), STRICT)


def _only_object(objects: Column) -> Column:
    return F.when(F.size(objects) == 2, objects.getItem(0))


#: The last top-level field of a name, up to its value, if no object or array stands before it.
FIELD = r"""^\s*\{(?:[^"{}\[\]]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*"%s"\s*:\s*"""


def _string_field(parsed: Column, text: Column, name: str) -> Column:
    """A text field of the parsed struct: strings and, as written, numbers; other JSON values are null.

    from_json renders any value as text for a string field. Booleans, objects and arrays
    then read true or false, or begin with a brace or bracket; only for such rare texts the
    value's type is looked up in a variant parse of the message, or in the message itself
    if that parse fails, as it does where a key is repeated. Fractions and exponents are
    rendered anew (1.50 as 1.5), so texts that look like one are read from the message.
    """
    raw = parsed.getField(name)
    # Cheap tests first: a number begins with a digit or a minus sign, and few such texts hold a point or an E.
    fraction = (raw >= "-") & (raw < ":") & (raw.contains(".") | raw.contains("E")) & raw.rlike("^-?[0-9]+[.]?[0-9]*(E-?[0-9]+)?$")
    written = F.regexp_extract(text, FIELD % name + r"""(-?[0-9][0-9.eE+-]*|.)""", 1)  # a number, or how another value begins
    suspicious = raw.isin("true", "false") | raw.startswith("{") | raw.startswith("[")
    token_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    )
    is_string = F.coalesce(token_type == F.lit("STRING"), written == F.lit('"'))
    return (
        F.when(suspicious, F.when(is_string, raw))
        .when(fraction, F.when(written.rlike("^-?[0-9]"), written).otherwise(raw))
        .otherwise(raw)
    )


def _fields(parsed: Column, text: Column) -> list[Column]:
    fields = [_string_field(parsed, text, name).alias(name) for name in CAMPAIGN_STRING_FIELDS]
    return fields + [parsed.getField(name).alias(name) for name in CAMPAIGN_TIME_FIELDS]


def campaign_struct(value: Column) -> Column:
    """Parse a binary or string campaign value into the eight-field struct, as one column.

    Prefer :func:`parse_campaigns` for frames: it parses each value once.
    """
    text = _text(value)
    return F.struct(*_fields(_only_object(_objects(text)), text))


def parse_campaigns(df: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Topic records to flat campaign rows: the kept record columns plus the eight fields.

    Every record yields one row, including those whose value does not parse.
    The parse result passes through a one-row generator: filters on campaign
    fields (null checks, the activity window) cannot be pushed below it, so
    each value is parsed exactly once instead of once per filter term. So do the
    fields, which a join would otherwise work out anew for every row that it makes of a record.
    """
    text = _text(F.col("value"))
    parsed = df.select(
        *keep, F.inline(F.array(F.struct(text.alias("_text"), _objects(text).alias("_c"))))
    )
    # The object is picked out before its fields are read: all in one step would be more code than the JVM compiles.
    picked = parsed.select(*keep, F.inline(F.array(F.struct("_text", _only_object(F.col("_c")).alias("_c")))))
    return picked.select(*keep, F.inline(F.array(F.struct(*_fields(F.col("_c"), F.col("_text"))))))


def encode_json(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Encode the given columns, in order, as one compact JSON object in ``value``.

    Null fields are omitted, instants stay JSON integers and non-ASCII text is
    written as itself.
    """
    return df.select(*keep, F.to_json(F.struct(*[F.col(c) for c in columns])).alias("value"))


def encode_notifications(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The trigger message of each notification, in notification column order."""
    return encode_json(df, NOTIFICATION_COLUMNS, keep)


def encode_campaigns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Campaign rows back to canonical campaign messages; parse_campaigns inverts it."""
    return encode_json(df, CAMPAIGN_FIELDS, keep)


def utc_day(epoch_secs: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_secs / F.lit(86400)).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return utc_day(F.unix_seconds(ts))
