"""Jobs that extract text and login codes from an archive of raw email messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.sizing import repartition_small_input
from tallyhouse.sources.mail import with_text_and_code
from tallyhouse.sources.tables import read_table

_DECODE_TASK_BYTES = 64 << 10


def _decoded(messages: DataFrame) -> DataFrame:
    return with_text_and_code(
        repartition_small_input(messages, _DECODE_TASK_BYTES, "mailbox", "seq")
    )


def mime_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text and the first six-digit code from each message."""
    messages = read_table(spark, data_dir, "mail_messages")
    return _decoded(messages).select("mailbox", "seq", "text", "code")


def extract_six_digit_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its timestamp, read flag and six-digit code, if any."""
    return _decoded(read_table(spark, data_dir, "mail_messages")).drop("text")


def first_matching_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mailbox's first unread message with a code and the number of messages scanned."""
    messages = read_table(spark, data_dir, "mail_messages")
    first_matches = (
        _decoded(messages.filter("NOT seen"))
        .groupBy("mailbox")
        .agg(expr("min(if(code IS NULL, NULL, struct(seq, code))) AS found"))
    )
    was_scanned = "NOT seen AND (found IS NULL OR seq <= found.seq)"
    return (
        null_safe_join(
            messages.select("mailbox", "seq", "seen"),
            first_matches,
            ["mailbox"],
            "left",
        )
        .groupBy("mailbox", "found")
        .agg(expr(f"count_if({was_scanned}) AS messages_read"))
        .select("mailbox", "found.seq", "found.code", "messages_read")
    )
