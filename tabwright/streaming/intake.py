"""Streaming ingestion and data profiling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from tabwright.functions.missing import is_missing
from tabwright.operators.encoding import text_columns
from tabwright.operators.profile import category_counts
from tabwright.plans.csv_files import get_csv_schema
from tabwright.sources.csv import CsvLoad, tag_line_outcomes
from tabwright.sources.tables import stream_table
from tabwright.sources.workspace import Outputs
from tabwright.streaming.runner import append_stream, upsert_aggregates


def stream_survey_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of survey CSV lines into a typed table.

    Writes the ``records`` table, where invalid lines are quarantined with their file, line number
    and rejection reason.
    """
    outputs = Outputs(spark, "stream_survey_csv_ingest", output_dir)
    csv_schema = get_csv_schema("survey_csv")
    tagged_df = tag_line_outcomes(
        stream_table(spark, data_dir, "survey_csv"), csv_schema
    )
    return CsvLoad.of(
        append_stream(tagged_df, outputs, "records", "outcome"), csv_schema
    ).records


def stream_missing_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing heights and weights per sport in the athlete stream. Writes ``counts``."""
    outputs = Outputs(spark, "stream_missing_counts", output_dir)
    athletes = stream_table(spark, data_dir, "athletes")
    height_missing = is_missing(athletes, "height")
    weight_missing = is_missing(athletes, "weight")
    counts = athletes.groupBy("sport").agg(
        count("*").alias("n_rows"),
        count_if(height_missing).alias("missing_height"),
        count_if(weight_missing).alias("missing_weight"),
        count_if(~height_missing & ~weight_missing).alias("n_measured"),
    )
    return upsert_aggregates(counts, outputs, "counts", ["sport"])


def stream_category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the census category vocabulary incrementally so encoders avoid a separate scan.

    Writes the ``vocabulary`` table with each category's row count and first row ID.
    """
    outputs = Outputs(spark, "stream_category_vocabulary", output_dir)
    census = stream_table(spark, data_dir, "census")
    counts = category_counts(census, text_columns(census), "row_id")
    return upsert_aggregates(counts, outputs, "vocabulary", ["column_name", "category"])
