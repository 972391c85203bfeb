"""Extract plain text from a column of raw RFC 822 messages."""

from __future__ import annotations

import email
import sys
from email.message import Message

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf
from pyspark.sql.types import StringType

from tallyhouse.functions.text import standalone_code

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def message_text(raw: Column) -> Column:
    """Extract the message body, concatenating all ``text/plain`` parts of a multipart message.

    Payloads are decoded as UTF-8 regardless of the declared charset, and invalid bytes are dropped.
    Returns an empty string for messages that cannot be parsed.
    """
    return pandas_udf(_extract_texts, StringType())(raw)


def with_text_and_code(messages_df: DataFrame) -> DataFrame:
    """Replace ``raw`` with the decoded ``text`` and its first six-digit ``code``."""
    decoded_df = messages_df.withColumn("text", message_text(col("raw"))).drop("raw")
    return decoded_df.withColumn("code", standalone_code(col("text")))


def _extract_texts(raw: pd.Series) -> pd.Series:
    return raw.map(_text)


def _text(raw: bytes) -> str:
    try:
        message = email.message_from_bytes(raw)
        parts = [message]
        if message.is_multipart():
            parts = [
                part
                for part in message.walk()
                if part.get_content_type() == "text/plain"
            ]
        return "".join(map(_decode_body, parts))
    except MemoryError:
        raise
    except Exception:
        # The email package has no dedicated exception for failures such as excessive nesting.
        return ""


def _decode_body(part: Message) -> str:
    # The email package does not recognize encoding names with trailing whitespace.
    if encoding := part["Content-Transfer-Encoding"]:
        part.replace_header("Content-Transfer-Encoding", str(encoding).strip())
    return (part.get_payload(decode=True) or b"").decode("utf-8", "ignore")
