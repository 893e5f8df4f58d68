"""Parsing and formatting instants carried inside JSON payloads.

Payload times arrive as ISO-8601 strings (``Z`` or a ``±hh:mm`` offset, with
0 to 9 fraction digits) or as JSON numbers of epoch seconds.  Both become a
UTC ``TIMESTAMP`` with digits beyond microseconds cut off, never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a zone designator; seconds and fraction optional.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})\z"
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})\z"

# Type names schema_of_variant gives for JSON numbers.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def is_iso_instant(text: Column) -> Column:
    return text.rlike(ISO_INSTANT)


def parse_iso_instant(text: Column) -> Column:
    """ISO text to TIMESTAMP; null when the calendar fields are impossible.

    The zone is explicit in the text, so the session time zone plays no part.
    """
    has_seconds = F.substring(text, 17, 1) == ":"
    full = F.when(has_seconds, text).otherwise(F.regexp_replace(text, _NO_SECONDS, "$1:00$2"))
    return full.try_cast("timestamp")


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """Epoch seconds, as a JSON number's text, to TIMESTAMP, cut to microseconds.

    The digits are cut from the text: a decimal would round those beyond its scale first.
    """
    plain = F.regexp_extract(seconds, r"^(-?\d+(?:\.\d{1,6})?)\d*\z", 1)
    exact = F.when(plain != "", plain).otherwise(seconds).try_cast("decimal(38,6)")
    return F.timestamp_micros((exact * F.lit(1000000)).try_cast("bigint"))
