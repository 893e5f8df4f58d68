"""hushflow: chat moderation and keyed order-log processing on Spark.

The package reduces rule changelogs to current tables, drops messages from
blocked senders, masks banned words in Unicode text, audits what it changed,
replays history against the rules in force at the time, and publishes and
consumes keyed JSON order records.  Every job is a DataFrame plan; streaming
jobs are thin Structured Streaming layers over the same functions.
"""

__all__ = ["schemas", "session"]
