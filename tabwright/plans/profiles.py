"""Data profiling across multiple loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.profile import encoding_widths, row_count, table_info
from tabwright.operators.table import drop_columns, union_with_tag
from tabwright.sources.tables import read_table

TRAINING_TABLES = ("census", "survey", "athletes", "flowers", "digits")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each training table to help detect incomplete loads."""
    counts = {
        table: row_count(read_table(spark, data_dir, table))
        for table in TRAINING_TABLES
    }
    return union_with_tag(counts, "table_name")


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the survey and athlete columns with their data types and non-missing value counts."""
    profiles = {
        t: table_info(_read_without_row_id(spark, data_dir, t))
        for t in ("survey", "athletes")
    }
    return union_with_tag(profiles, "table_name")


def encoding_width_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-hot encoded width of each census and athlete column."""
    widths = {
        t: encoding_widths(_read_without_row_id(spark, data_dir, t))
        for t in ("census", "athletes")
    }
    return union_with_tag(widths, "table_name")


def _read_without_row_id(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return drop_columns(read_table(spark, data_dir, table), ["row_id"])
