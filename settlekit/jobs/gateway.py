"""Gateway reports over ``gateway_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.plans import gateway as plan
from settlekit.sources.tables import read_table

MESSAGES = "gateway_messages"


def _messages(spark: SparkSession, tables: str):
    return read_table(spark, tables, MESSAGES)


def gateway_reply_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed fields of every reply message."""
    return plan.reply_fields(_messages(spark, tables))


def reply_request_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Replies paired with their originating requests."""
    return plan.reply_request_pairs(_messages(spark, tables))


def gateway_prepay_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Client payment parameters per reply and request."""
    return plan.prepay_replies(_messages(spark, tables))


def gateway_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Replies per merchant and code pair."""
    return plan.code_counts(_messages(spark, tables))


def gateway_unanswered_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests without replies and replies without requests."""
    return plan.unanswered(_messages(spark, tables))


def gateway_daily_health(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, answers, successes and waiting times per day and merchant."""
    return plan.daily_health(_messages(spark, tables))
