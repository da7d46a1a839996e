"""Validation of incoming CSV files before loading or training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.table import union_with_tag
from tabwright.sources.csv import CsvLoad, infer_line_types, load_lines, validate_files
from tabwright.sources.tables import read_table
from tabwright.sources.workspace import Outputs

# DDL schema of the parsed records for each table of raw CSV lines.
CSV_SCHEMAS = {
    "census_csv": """age int, workclass string, fnlwgt bigint, education string,
        education_years int, marital_status string, occupation string, household_role string,
        sex string, capital_gain int, capital_loss int, hours_per_week int, home_country string,
        income string""",
    "survey_csv": """marriage_rating double, age double, years_married double, children double,
        religiosity double, education_years double, occupation_level double,
        spouse_occupation_level double, affair int""",
    "athletes_csv": """full_name string, nationality string, sex string, height double,
        weight double, sport string, gold int, silver int, bronze int, captain boolean,
        notes string""",
}


def get_csv_schema(table: str) -> StructType:
    """Return the record schema for a raw CSV table."""
    return StructType.fromDDL(CSV_SCHEMAS[table])


def ingest_csv_table(
    spark: SparkSession, data_dir: str, table: str, outputs: Outputs
) -> CsvLoad:
    """Load a raw CSV table into the ``records`` output, quarantining invalid lines."""
    return load_lines(
        read_table(spark, data_dir, table),
        get_csv_schema(table),
        outputs.path("records"),
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's headers, blank lines, valid records and invalid lines by error type."""
    reports = {
        t: validate_files(read_table(spark, data_dir, t), get_csv_schema(t))
        for t in CSV_SCHEMAS
    }
    return union_with_tag(reports, "table_name")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values to reveal columns with unexpected text."""
    reports = {
        table: infer_line_types(
            read_table(spark, data_dir, table), get_csv_schema(table).names
        )
        for table in CSV_SCHEMAS
    }
    return union_with_tag(reports, "table_name")
