"""CSV ingestion: strict line validation, typed loading and schema inference.

A *line table* has the columns ``line_id``, ``file_name``, ``line_no`` and ``raw_line``. Line 1 of
each file is its header, and empty lines are classified as blank. Each remaining line is one record
in the format described in :mod:`tabwright.functions.csv_fields`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tabwright.functions.columns import columns, quoted, with_sql_columns
from tabwright.functions.csv_fields import (
    all_safe_to_cast,
    has_unclosed_quote,
    is_valid_value,
    split_fields,
    cast_field,
    unescape_quotes,
    null_if_missing,
)
from tabwright.operators.ordered import OrderedRows
from tabwright.sources.tables import create_local_table, spread
from tabwright.sources.workspace import new_result_path, materialize, write_table

# In order of precedence: a line gets the first status that applies.
STATUSES = ("header", "blank", "bad_quotes", "bad_width", "bad_type", "valid")
REJECTED_COLUMNS = ("line_id", "file_name", "line_no", "reason", "raw_line")

# Bit flags for the value types observed in a column: bigint, double, boolean and string.
_WHOLE, _FRACTIONAL, _TRUTH, _TEXT = 1, 2, 4, 8


@dataclass(frozen=True)
class CsvLoad:
    """Result of a CSV load: typed records, and rejected lines with their rejection reasons."""

    records: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, outcomes: DataFrame, schema: StructType) -> "CsvLoad":
        """Split the written output of :func:`tag_line_outcomes` into loaded and rejected rows."""
        loaded_df = outcomes.where(col("outcome") == "loaded")
        rejected_df = outcomes.where(col("outcome") == "rejected")
        return cls(
            records=loaded_df.select("line_id", "file_name", *columns(schema.names)),
            rejected=rejected_df.select(*REJECTED_COLUMNS),
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a line table, with ``line_id`` ordered by file name and line number."""
    return _with_source_positions(
        spark.read.text(path).select(_origin(), "value")
    ).selectExpr(
        "_position + 1 AS line_id",
        "_origin.file AS file_name",
        "_position_in_file + 1 AS line_no",
        "value AS raw_line",
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``status`` and the typed columns of ``schema`` to a batch or streaming line table.

    The typed columns are meaningful only where the status is ``valid``.
    """
    types = {
        f"_field_{i}": field.dataType.simpleString() for i, field in enumerate(schema)
    }
    raw_exprs = {
        field: null_if_missing(f"get(_fields, {i})") for i, field in enumerate(types)
    }
    typed_exprs, type_checks = {}, []
    for name, (field, dtype) in zip(schema.names, types.items()):
        if dtype == "string":
            typed_exprs[name] = (
                f"if(_has_doubled_quotes, {unescape_quotes(field)}, {field})"
            )
        else:
            typed_exprs[name] = cast_field(field, dtype, "_well_spelt")
            type_checks.append(
                f"({field} IS NULL OR {is_valid_value(quoted(name), dtype)})"
            )
    status_expr = f"""CASE
        WHEN line_no = 1 THEN 'header'
        WHEN raw_line = '' THEN 'blank'
        WHEN _fields IS NULL THEN 'bad_quotes'
        WHEN size(_fields) != {len(schema)} THEN 'bad_width'
        WHEN {" AND ".join(type_checks) or "true"} THEN 'valid'
        ELSE 'bad_type' END"""
    parsed_df = with_sql_columns(
        lines,
        {"_fields": split_fields("raw_line")},
        raw_exprs,
        {
            "_well_spelt": all_safe_to_cast(types),
            "_has_doubled_quotes": "contains(raw_line, '\"\"')",
        },
        typed_exprs,
        {"status": status_expr},
    )
    return parsed_df.selectExpr(*map(quoted, [*lines.columns, *schema.names, "status"]))


def valid_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the ``line_id`` and typed fields of each valid record, for single-pass jobs."""
    parsed_df = parse_lines(spread(lines, "line_id"), schema)
    return _filter_without_pushdown(
        parsed_df, col("status") == "valid", "line_id", *columns(schema.names)
    )


def tag_line_outcomes(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop header and blank lines, and set ``outcome`` to ``loaded`` or ``rejected``."""
    status = col("status")
    is_invalid = status != "valid"
    return _filter_without_pushdown(
        parse_lines(lines, schema),
        ~status.isin("header", "blank"),
        "line_id",
        "file_name",
        "line_no",
        *columns(schema.names),
        when(is_invalid, status).alias("reason"),
        when(is_invalid, col("raw_line")).alias("raw_line"),
        when(is_invalid, "rejected").otherwise("loaded").alias("outcome"),
    )


def load_lines(
    lines: DataFrame, schema: StructType, path: str | None = None
) -> CsvLoad:
    """Parse the lines once, into ``path/outcome=loaded`` and ``path/outcome=rejected``."""
    spark = lines.sparkSession
    path = path or new_result_path(spark, "csv-load")
    outcomes = tag_line_outcomes(spread(lines, "line_id"), schema)
    outcomes.write.partitionBy("outcome").parquet(path)
    return CsvLoad.of(spark.read.schema(outcomes.schema).parquet(path), schema)


def validate_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count each file's lines, in total (``n_lines``) and per status (``n_<status>``)."""
    counts = [
        count_if(col("status") == status).alias(f"n_{status}") for status in STATUSES
    ]
    parsed_df = parse_lines(spread(lines, "line_id"), schema)
    return parsed_df.groupBy("file_name").agg(count("*").alias("n_lines"), *counts)


def infer_line_types(lines: DataFrame, names: list[str]) -> DataFrame:
    """Run :func:`infer_types` on records with valid quoting and the expected field count."""
    records = spread(lines.where("line_no != 1 AND raw_line != ''"), "line_id")
    fields_df = records.selectExpr(f"{split_fields('raw_line')} AS fields")
    return infer_types(
        fields_df, when(size("fields") == len(names), col("fields")), names
    )


def infer_types(df: DataFrame, fields: Column, names: list[str]) -> DataFrame:
    """Infer column types by scanning the string array ``fields`` in every row.

    Each column gets the first of ``bigint``, ``double`` and ``boolean`` that fits all its values,
    falling back to ``string``. Columns with no values default to ``double``. Returns ``position``,
    ``column_name``, ``inferred_type``, ``n_present`` and ``n_missing``.
    """

    def matches_type(dtype: str) -> str:
        return is_valid_value(cast_field("field", dtype), dtype)

    # Fast path: the first character identifies most strings, skipping the three type checks.
    type_flag = f"""CASE
        WHEN field IS NULL THEN 0
        WHEN field >= 'A' AND left(field, 1) NOT IN ('t', 'T', 'f', 'F') THEN {_TEXT}
        WHEN {matches_type("bigint")} THEN {_WHOLE}
        WHEN {matches_type("double")} THEN {_FRACTIONAL}
        WHEN {matches_type("boolean")} THEN {_TRUTH}
        ELSE {_TEXT} END"""
    inferred_type = f"""CASE
        WHEN kinds = {_WHOLE} THEN 'bigint'
        WHEN coalesce(kinds, 0) <= {_WHOLE | _FRACTIONAL} THEN 'double'
        WHEN kinds = {_TRUTH} THEN 'boolean'
        ELSE 'string' END"""
    column_stats = (
        df.select(posexplode(fields).alias("position", "field"))
        .withColumn("field", expr(null_if_missing("field")))
        .groupBy("position")
        .agg(
            bit_or(expr(type_flag)).alias("kinds"),
            count("field").alias("n_present"),
            count("*").alias("n_fields"),
        )
    )
    header = create_local_table(
        df.sparkSession, enumerate(names), "position int, column_name string"
    )
    return header.join(column_stats, "position", "left").selectExpr(
        "position",
        "column_name",
        f"{inferred_type} AS inferred_type",
        "coalesce(n_present, 0) AS n_present",
        "coalesce(n_fields - n_present, 0) AS n_missing",
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row, converting missing-value tokens to null.

    Quoted fields may contain line breaks. Records with too few fields are padded with nulls, and
    records with too many fail the job. Without a ``schema``, an extra pass infers types from all
    values. With one, a type mismatch fails the job; use :func:`load_lines` to quarantine such
    lines instead.

    Each file is read by one task. Disable ``multi_line`` to split large files across tasks; a line
    with an unclosed quote is then an error. ``position`` names an optional zero-based row index
    column that runs across all files in file name order.
    """
    raw_df = _read_fields(spark, path, multi_line)
    names = raw_df.columns[1:]
    if schema is None:
        inferred_df = infer_types(raw_df, array(*columns(names)), names)
        types = {
            row.column_name: row.inferred_type for row in sorted(inferred_df.collect())
        }
    else:
        types = {field.name: field.dataType.simpleString() for field in schema}
    raw_exprs = [null_if_missing(quoted(name)) for name in names]
    typed_exprs = [
        f"""if({field} IS NULL OR {is_valid_value(cast_field(field, dtype), dtype)}, {cast_field(field, dtype)},
            raise_error('not a valid {dtype}: ' || {field})) AS {quoted(name)}"""
        for field, (name, dtype) in zip(raw_exprs, types.items(), strict=True)
    ]
    if position is None:
        return raw_df.selectExpr(*typed_exprs)
    return _with_source_positions(raw_df).selectExpr(
        f"_position AS {quoted(position)}", *typed_exprs
    )


def import_csv(
    spark: SparkSession,
    csv_path: str,
    schema: StructType | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write CSV records to a typed Parquet table, keyed by their source ``position``."""
    records = read_csv(spark, csv_path, schema, position="position")
    return write_table(records, path or new_result_path(spark, "csv-import"))


def _read_fields(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read each record's fields as strings, along with its ``_origin`` metadata."""
    if not multi_line:
        bad_line = spark.read.text(path).where(has_unclosed_quote("value")).first()
        if bad_line:
            raise ValueError(
                f"a line ends inside quotes, which needs multi_line: {bad_line.value}"
            )
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    header_schema = spark.read.csv(path, **options).schema
    names = header_schema.names
    schema = StructType(list(header_schema)).add("_misfit", "string")
    records = spark.read.csv(
        path, schema, columnNameOfCorruptRecord="_misfit", **options
    )
    # Spark only detects a wrong field count if all fields are read, so the error includes them all.
    n_fields = size(expr(split_fields(r"trim(BOTH '\r\n' FROM _misfit)")))
    error_msg = concat_ws(
        ",", lit("a record is too long or badly quoted"), *columns(names)
    )
    check = assert_true(
        col("_misfit").isNull() | n_fields.between(1, len(names)), error_msg
    )
    return records.select(_origin(), *columns(names)).where(check.isNull())


def _origin() -> Column:
    """Return a row's source file, block offset and an ID that increases within the block."""
    return expr(
        """struct(_metadata.file_path AS file, _metadata.file_block_start AS block,
        monotonically_increasing_id() AS serial) AS _origin"""
    )


def _with_source_positions(df: DataFrame) -> DataFrame:
    """Add zero-based ``_position`` and ``_position_in_file`` columns derived from ``_origin``.

    Only one row per block is sorted. Row positions are computed from cumulative block row counts.
    """
    # The generated IDs depend on how blocks are assigned to tasks, so materialize to freeze them.
    df = materialize(df, "csv-rows")
    block_key = expr("_origin.file || char(1) || lpad(_origin.block, 19, '0')")
    df = df.withColumn("_block", block_key)
    block_sizes = df.groupBy("_block", "_origin.file").agg(
        count("*").alias("size"), (F.max("_origin.serial") + 1).alias("next_serial")
    )
    offsets = (
        OrderedRows.of(materialize(block_sizes, "csv-blocks"), "_block")
        .running_sums({"end": "size"})
        .selectExpr(
            "_block",
            "end - next_serial AS _position",
            "sum(size) OVER (PARTITION BY file ORDER BY _block) - next_serial AS _position_in_file",
        )
    )
    positions = {
        name: f"_origin.serial + {name}" for name in ("_position", "_position_in_file")
    }
    return with_sql_columns(
        df.join(materialize(offsets, "csv-blocks"), "_block"), positions
    )


def _filter_without_pushdown(
    df: DataFrame, condition: Column, *cols: Column | str
) -> DataFrame:
    """Filter with a generator that emits zero or one row, preventing predicate pushdown.

    Catalyst would push a plain filter below the parsing and repeat the parsing once per field.
    """
    return df.select(inline(when(condition, array(struct(*cols)))))
