"""Schemas shared by every log and typed table."""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The envelope every keyed log uses: Kafka-like records stored as Parquet.
ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

ENVELOPE_COLUMNS = ["key", "value", "partition", "seq", "ts", "headers"]
RAW_COLUMNS = ["key", "value", "partition", "seq", "ts"]

MESSAGE_FIELDS = ["id", "senderId", "recipientId", "text", "timestamp"]
MESSAGE_COLUMNS = ["key", "partition", "seq", "ts"] + MESSAGE_FIELDS

ORDER_FIELDS = ["id", "username", "createdAt"]
ORDER_COLUMNS = ["key", "partition", "seq", "ts"] + ORDER_FIELDS

# A rule table row: the latest record of one key of a changelog.
RULE_COLUMNS = ["key", "value", "seq", "ts"]

ORDER_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
