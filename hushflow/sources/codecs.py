"""Decoding and encoding JSON payloads of chat and order logs.

Decoders never drop a record silently: every record lands either in the typed
output or in a quarantine of raw records.  Each record is parsed once with
``from_json``; only records whose time field is not an ISO string are parsed a
second time (as a variant) to read an epoch number exactly and to tell a JSON
number from a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hushflow.functions.instants import (
    NUMERIC_VARIANT, epoch_seconds_to_instant, is_iso_instant, parse_iso_instant)
from hushflow.schemas import MESSAGE_COLUMNS, MESSAGE_FIELDS, ORDER_COLUMNS, RAW_COLUMNS

_CORRUPT = "_corrupt_record"
_MESSAGE_JSON = ("id string, senderId string, recipientId string, text string, "
                 f"timestamp string, {_CORRUPT} string")
_ORDER_JSON = f"id string, username string, createdAt string, {_CORRUPT} string"

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

JSON_OUT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _parse(value: Column, schema: str) -> Column:
    return F.from_json(value, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT})


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# A payload with one closing brace, and only white space behind it.
_ONE_BRACE = r"\A[^}]*\}[ \t\r\n]*\z"


def _nothing_follows(value: Column) -> Column:
    """Whether a payload ends with its first JSON value; the parser doesn't look further.

    That is plain where the only closing brace is the last character.  Otherwise the payload is parsed as the
    first of two elements of an array, and the second must be what was put there.
    """
    parts = F.from_json(F.concat(F.lit("["), value, F.lit(',"end"]')), "array<string>", _STRICT)
    both = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == F.lit("end"))
    # a condition with "or" might parse both ways at once
    return F.when(value.rlike(_ONE_BRACE), F.lit(True)).otherwise(F.coalesce(both, F.lit(False)))


def _iso_time(text: Column) -> Column:
    """``struct(ts)`` where ``text`` has the form of an ISO instant, else null.  As a column of its own it is read once."""
    return F.when(is_iso_instant(text), F.struct(parse_iso_instant(text).alias("ts")))


def _instant_field(text: Column, iso_time: Column, variant: Column, field: str):
    """(instant, ok) for a payload time field that may be ISO text or epoch seconds.

    ``text`` is the field as ``from_json`` read it, ``iso_time`` its
    :func:`_iso_time`, and ``variant`` the payload parsed as a variant (only
    present where the text is not ISO).  Null or
    missing gives a null instant; an ISO string is parsed; anything else is
    accepted only when the JSON value is a number.
    """
    iso, iso_ts = iso_time.isNotNull(), iso_time["ts"]
    kind = F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))
    epoch_ts = epoch_seconds_to_instant(F.try_variant_get(variant, f"$.{field}", "string"))
    is_number = F.coalesce(kind.rlike(NUMERIC_VARIANT), F.lit(False))
    instant = (F.when(text.isNull(), F.lit(None).cast("timestamp"))
               .when(iso, iso_ts)
               .when(is_number, epoch_ts))
    ok = (F.when(text.isNull(), F.lit(True))
          .when(iso, iso_ts.isNotNull())
          .otherwise(is_number & epoch_ts.isNotNull()))
    return instant, ok


def _object_ok(value: Column, parsed: Column) -> Column:
    """A non-empty payload that parsed as one JSON object.  Never null."""
    return (value.isNotNull() & (value != "") & parsed.isNotNull()
            & parsed[_CORRUPT].isNull() & _nothing_follows(value))


def object_fields(value: Column, *names: str) -> Column:
    """The named fields of a payload, as texts; null where it isn't one JSON object."""
    parsed = _parse(value, ", ".join(f"{n} string" for n in (*names, _CORRUPT)))
    return F.when(_object_ok(value, parsed), parsed)


def _payload_problem(value: Column, parsed: Column, is_object: Column) -> Column:
    """Why a payload is not one JSON object, or null when it is (``is_object``)."""
    body = F.trim(value)
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(value == "", F.lit("empty"))
            .when(parsed.isNull(), F.lit("blank"))
            .when(is_object, F.lit(None).cast("string"))
            .when(body == F.lit("null"), F.lit("json_null"))
            .when(body.startswith("["), F.lit("json_array"))
            .when(body.rlike(r"^[\[{]"), F.lit("invalid_json"))
            .when(F.try_parse_json(value).isNotNull(), F.lit("json_scalar"))
            .otherwise(F.lit("invalid_json")))


def _variant_where(value: Column, needed: Column) -> Column:
    return F.when(needed, F.try_parse_json(value))


def with_message_fields(log: DataFrame) -> DataFrame:
    """Add the decoded message fields and a ``_ok`` flag to every log row."""
    ts_text = F.col("_j.timestamp")
    staged = (log.withColumn("_j", _parse(F.col("value"), _MESSAGE_JSON)).withColumn("_iso", _iso_time(ts_text))
              .withColumn("_object", _object_ok(F.col("value"), F.col("_j")))
              .withColumn("_v", _variant_where(F.col("value"), ts_text.isNotNull() & F.col("_iso").isNull())))
    instant, ts_ok = _instant_field(ts_text, F.col("_iso"), F.col("_v"), "timestamp")
    ok = F.col("_object")
    return staged.select(
        *log.columns,
        *[F.col(f"_j.{f}").alias(f) for f in MESSAGE_FIELDS if f != "timestamp"],
        F.when(ok, instant).alias("timestamp"),
        F.coalesce(ok & ts_ok, F.lit(False)).alias("_ok"),
        F.coalesce(_payload_problem(F.col("value"), F.col("_j"), F.col("_object")),
                   F.when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_timestamp"))).alias("_problem"),
    )


def rows_where(df: DataFrame, cond: Column, cols: list[str]) -> DataFrame:
    """``df.where(cond).select(cols)`` that parses each payload, or masks each text, only once.

    A plain filter would be pushed below the projection that parses the JSON
    and inline the parse into its condition, parsing every record twice.  A
    generator emitting zero or one row per input keeps the parse in one place.
    """
    keep = F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(F.inline(keep))


def message_texts(log: DataFrame) -> DataFrame:
    """``partition, seq, ts, text`` of each record, as decoding gives it; malformed records may have a text too."""
    return log.select("partition", "seq", "ts", _parse(F.col("value"), "text string")["text"].alias("text"))


def decode_messages(log: DataFrame, on_error: str = "skip", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed chat messages from a chat log; malformed records are left out.

    ``keep`` names further columns of the log to carry along.

    ``on_error='fail'`` raises instead, failing the whole job on the first
    malformed record; nothing the plan writes is committed when it fails.
    """
    df = with_message_fields(log)
    if on_error == "fail":
        df = df.withColumn("_ok", F.when(
            F.col("_ok"), F.lit(True)).otherwise(F.raise_error(F.concat(
                F.lit("malformed chat record at partition "), F.col("partition").cast("string"),
                F.lit(" seq "), F.col("seq").cast("string")))))
    elif on_error != "skip":
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    return rows_where(df, F.col("_ok"), [*MESSAGE_COLUMNS, *keep])


def message_quarantine(log: DataFrame) -> DataFrame:
    """Raw chat records that cannot be decoded, for inspection and replay."""
    return rows_where(with_message_fields(log), ~F.col("_ok"), RAW_COLUMNS)


# Text that from_json may have produced from a JSON number, boolean, object or array.
_NOT_A_STRING = r"^(-?[0-9]|true$|false$|\{|\[)"


def with_order_fields(log: DataFrame) -> DataFrame:
    """Add decoded order fields and an ``_ok`` flag to every order log row."""
    ts_text = F.col("_j.createdAt")
    user = F.col("_j.username")
    needs_variant = ((ts_text.isNotNull() & F.col("_iso").isNull())
                     | F.coalesce(user.rlike(_NOT_A_STRING), F.lit(False)))
    staged = (log.withColumn("_j", _parse(F.col("value"), _ORDER_JSON)).withColumn("_iso", _iso_time(ts_text))
              .withColumn("_object", _object_ok(F.col("value"), F.col("_j")))
              .withColumn("_v", _variant_where(F.col("value"), needs_variant)))
    instant, ts_ok = _instant_field(ts_text, F.col("_iso"), F.col("_v"), "createdAt")
    user_kind = F.schema_of_variant(F.variant_get(F.col("_v"), "$.username", "variant"))
    user_ok = (user.isNull() | ~user.rlike(_NOT_A_STRING)
               | F.coalesce(user_kind == F.lit("STRING"), F.lit(False)))
    ok = F.col("_object") & F.coalesce(
        F.col("_j.id").rlike(UUID_TEXT), F.lit(False)) & user_ok & ts_ok
    return staged.select(
        *log.columns,
        F.lower(F.col("_j.id")).alias("id"),
        user.alias("username"),
        instant.alias("createdAt"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        F.coalesce(_payload_problem(F.col("value"), F.col("_j"), F.col("_object")),
                   F.when(~F.coalesce(F.col("_j.id").rlike(UUID_TEXT), F.lit(False)), F.lit("bad_id")),
                   F.when(~user_ok, F.lit("bad_username")),
                   F.when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_created_at"))).alias("_problem"),
    )


def decode_orders(log: DataFrame) -> DataFrame:
    """Typed orders; bad records are tolerated and go to ``rejected_orders``."""
    return rows_where(with_order_fields(log), F.col("_ok"), ORDER_COLUMNS)


def rejected_orders(log: DataFrame) -> DataFrame:
    """Raw order records that fail decoding."""
    return rows_where(with_order_fields(log), ~F.col("_ok"), RAW_COLUMNS)


def _epoch_decimal(ts: Column) -> Column:
    return (F.unix_micros(ts).cast("decimal(38,9)") / F.lit(1000000)).cast("decimal(38,9)")


def message_json(epoch: bool = False) -> Column:
    """JSON text of the five message fields; nulls are written as null."""
    ts = _epoch_decimal(F.col("timestamp")) if epoch else F.col("timestamp")
    return F.to_json(F.struct(F.col("id"), F.col("senderId"), F.col("recipientId"),
                              F.col("text"), ts.alias("timestamp")), JSON_OUT)


def encode_messages(messages: DataFrame, epoch: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Log records for typed messages, under their original key and offset, with the columns in ``keep``."""
    return messages.select("key", message_json(epoch).alias("value"), "partition", "seq", "ts", *keep)


def order_json() -> Column:
    return F.to_json(F.struct("id", "username", "createdAt"), JSON_OUT)
