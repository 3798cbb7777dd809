"""Jobs over logged search questions and viewer profiles (privacy and text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import questions as Q
from courtside.sources.tables import read_table

DEFAULT_SALT = "courtside-default-salt"


def mask_questions(spark: SparkSession, tables_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Questions with personal data redacted and users replaced by salted keys."""
    return Q.mask_questions(read_table(spark, tables_dir, "search_requests"), salt)


def mask_viewers(spark: SparkSession, tables_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Viewer profiles without personal data."""
    return Q.mask_viewers(read_table(spark, tables_dir, "viewers"), salt)


def repeated_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions asked at least twice after normalising case and spacing."""
    return Q.repeated_questions(read_table(spark, tables_dir, "search_requests"))


def question_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies in logged questions."""
    return Q.question_term_counts(read_table(spark, tables_dir, "search_requests"))


def mask_pii(spark: SparkSession, tables_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Logged questions with e-mails, phones and IPs redacted and users keyed by salted hashes."""
    return mask_questions(spark, tables_dir, salt)
