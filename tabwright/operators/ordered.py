"""Running sums, lead values and row numbers over a global order, without a single-partition sort.

Rows are range-partitioned on the sort key. A *cell* holds the rows of one (group, range) pair, and
window functions run per cell. One summary row per cell then propagates totals and boundary values
across cells. Range boundaries affect only load balancing: results are exact for any boundaries.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, struct
from pyspark.sql.types import NumericType, StringType

from tabwright.functions.columns import (
    array_literal,
    column,
    bucket_index,
    aliased_exprs,
    quoted,
    with_sql_columns,
)
from tabwright.session import core_count
from tabwright.sources.tables import cached

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 1 << 16
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 32

# Windows over a group's cell summaries, of which there are at most MAX_RANGES.
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
RANGE_WINDOW = "PARTITION BY _group ORDER BY _range"
PRECEDING_RANGES_WINDOW = (
    f"{RANGE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
ALL_RANGES_WINDOW = f"{RANGE_WINDOW} {_UNBOUNDED_FRAME}"


def compute_range_boundaries(
    df: DataFrame, name: str, max_rows: int | None = None
) -> list:
    """Return ascending boundaries that split a numeric or string column into similar-sized ranges.

    Pass ``max_rows`` if an upper bound on the row count is cheaper to get than an exact count.
    """
    boundary_type = _get_boundary_type(df, name)
    n_rows = df.count() if max_rows is None else max_rows
    if n_rows == 0:
        return []
    target_ranges = max(
        _RANGES_PER_TASK * core_count(df.sparkSession), n_rows / ROWS_PER_RANGE
    )
    n_ranges = min(math.ceil(target_ranges), MAX_RANGES)
    sample_df = df.select(column(name).cast(boundary_type).alias("value")).sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0
    )
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    if boundary_type == "double":
        return sorted(
            set(sample_df.approxQuantile("value", quantiles, 0.25 / n_ranges))
        )
    values = sorted(value for (value,) in sample_df.dropna().collect())
    return sorted({values[int(q * len(values))] for q in quantiles if values})


def _get_boundary_type(df: DataFrame, name: str) -> str:
    """Return the SQL type for range boundaries, which must preserve the column's sort order."""
    data_type = df.schema[name].dataType
    if not isinstance(data_type, (NumericType, StringType)):
        raise TypeError(f"{name} must be a number or a text to order rows by")
    return "string" if isinstance(data_type, StringType) else "double"


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered by a numeric or string ``key``, unique and non-null within each ``by`` group.

    Methods take mappings of column names to SQL expressions. Expressions over rows may use the
    :attr:`inside` window. Expressions over cell summaries may use ``RANGE_WINDOW``,
    ``PRECEDING_RANGES_WINDOW`` and ``ALL_RANGES_WINDOW``.

    Attributes:
        cells: The rows with their ``_cell`` (range and group) and ``_task`` (target partition).
        n_tasks: The number of partitions for the ranges, or None if each group is a single cell.
        is_dealt: Whether ``cells`` has already been repartitioned by ``_task``.
    """

    cells: DataFrame
    key: str
    descending: bool
    n_tasks: int | None
    is_dealt: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        by: Sequence[str] = (),
        descending: bool = False,
        edges: Sequence | None = None,
    ) -> "OrderedRows":
        """Order ``df``. Pass ``edges`` from a cheaper table with the same keys to avoid extra scans.

        Empty ``edges`` put each group in a single cell, which suits groups known to be small.
        """
        edges = compute_range_boundaries(df, key) if edges is None else edges
        range_index = bucket_index(quoted(key), edges, _get_boundary_type(df, key))
        group = F.expr(f"struct({', '.join(map(quoted, by))}) AS group")
        cell = struct(
            (-range_index if descending else range_index).alias("range"), group
        )
        n_tasks = None
        partition_expr = "hash(_cell.group)"
        if edges:
            # Assign each group's ranges to partitions round-robin, since hashing would cause skew.
            n_tasks = max(core_count(df.sparkSession), len(edges) // _RANGES_PER_TASK)
            partition_expr = f"coalesce(int(pmod(bigint({partition_expr}) + _cell.range, {n_tasks})), 0)"
        cells_df = with_sql_columns(
            df.withColumn("_cell", cell).drop(*by), {"_task": partition_expr}
        )
        return cls(cells_df, key, descending, n_tasks)

    @property
    def inside(self) -> str:
        """The window specification that orders rows by key within each cell."""
        direction = "DESC" if self.descending else "ASC"
        return f"PARTITION BY _task, _cell ORDER BY {quoted(self.key)} {direction}"

    def with_columns(self, expressions: Mapping[str, str]) -> "OrderedRows":
        """Add columns that depend only on rows in the same cell."""
        partitioned_df = self.cells if self.is_dealt else self._dealt(self.cells)
        return replace(
            self, cells=with_sql_columns(partitioned_df, expressions), is_dealt=True
        )

    def with_next_key(self, name: str) -> "OrderedRows":
        """Add the next row's key, or null for the last row of a group."""
        key = quoted(self.key)
        ordered = self.with_columns({name: f"lead({key}) OVER ({self.inside})"})
        if not self.n_tasks:
            return ordered
        first_keys_df = self._per_cell(
            {"_beyond": f"{'max' if self.descending else 'min'}({key})"}
        )
        next_keys_df = with_sql_columns(
            first_keys_df, {"_beyond": f"lead(_beyond) OVER ({RANGE_WINDOW})"}
        )
        filled_df = with_sql_columns(
            ordered._joined(next_keys_df), {name: f"coalesce({name}, _beyond)"}
        )
        return replace(ordered, cells=filled_df.drop("_beyond"))

    def summaries(self, measures: Mapping[str, str], **extra_aggs: str) -> DataFrame:
        """Return one summary row per cell, with its grouping columns in the struct ``_group``.

        Each measure is summed over the cell as ``<name>_cell``, over the preceding cells as
        ``<name>_before`` and over the group as ``<name>_total``. In ``extra_aggs``, a measure's name
        refers to its running sum within the cell. Only ``extra_aggs`` require sorting the rows.
        """
        sum_exprs = {f"{name}_cell": f"sum({expr})" for name, expr in measures.items()}
        cross_cell_exprs = {}
        for name in measures:
            cross_cell_exprs[f"{name}_before"] = (
                f"coalesce(sum({name}_cell) OVER ({PRECEDING_RANGES_WINDOW}), 0)"
            )
            cross_cell_exprs[f"{name}_total"] = (
                f"sum({name}_cell) OVER ({ALL_RANGES_WINDOW})"
            )
        ordered = self.with_columns(self._sums_so_far(measures)) if extra_aggs else self
        return with_sql_columns(
            ordered._per_cell(sum_exprs | extra_aggs), cross_cell_exprs
        )

    def running_sums(
        self, measures: Mapping[str, str], summaries_df: DataFrame | None = None
    ) -> DataFrame:
        """Add each measure's inclusive running sum, and its group total as ``<name>_total``.

        Pass :meth:`summaries` of the same measures to also join its extra columns onto each row.
        """
        sum_exprs = self._sums_so_far(measures)
        if summaries_df is None and not self.n_tasks:
            for name, expr in measures.items():
                sum_exprs[f"{name}_total"] = (
                    f"sum({expr}) OVER ({self.inside} {_UNBOUNDED_FRAME})"
                )
            df = self.with_columns(sum_exprs).cells
        else:
            summaries_df = (
                self.summaries(measures) if summaries_df is None else summaries_df
            )
            df = self.with_columns(sum_exprs)._joined(summaries_df)
            df = with_sql_columns(
                df, {name: f"{name} + {name}_before" for name in measures}
            )
            df = df.drop(
                *(
                    f"{name}_{suffix}"
                    for name in measures
                    for suffix in ("cell", "before")
                )
            )
        return df.selectExpr("_cell.group.*", "* EXCEPT (_task, _cell)")

    def numbered(self, name: str) -> DataFrame:
        """Add a 0-based row number within each group."""
        return with_sql_columns(
            self.running_sums({name: "1"}), {name: f"{name} - 1"}
        ).drop(f"{name}_total")

    def _sums_so_far(self, measures: Mapping[str, str]) -> dict[str, str]:
        running_window = f"{self.inside} ROWS UNBOUNDED PRECEDING"
        return {
            name: f"sum({expr}) OVER ({running_window})"
            for name, expr in measures.items()
        }

    def _per_cell(self, aggregates: Mapping[str, str]) -> DataFrame:
        cell_keys = {"_group": "_cell.group", "_range": "_cell.range"}
        return self.cells.groupBy("_task", "_cell").agg(
            *aliased_exprs({**cell_keys, **aggregates})
        )

    def _joined(self, summaries_df: DataFrame) -> DataFrame:
        """Join the summaries to their cells, co-partitioning them to avoid reshuffling the rows."""
        return self.cells.join(
            self._dealt(summaries_df.drop("_group", "_range")), ["_task", "_cell"]
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.n_tasks, "_task") if self.n_tasks else df


def find_boundary_keys(df: DataFrame, key: str, n_splits: int) -> list:
    """Split the rows evenly in key order and return the maximum key of every split but the last.

    The first ``n mod n_splits`` splits get one extra row, and empty splits have no key. The table
    is scanned once, and only the ranges that contain a split boundary are sorted.
    """
    boundary_type = _get_boundary_type(df, key)
    with cached(df.select(column(key).alias("key"))) as keys_df:
        edges = compute_range_boundaries(keys_df, "key")
        keys_df = keys_df.withColumn("range", bucket_index("key", edges, boundary_type))
        range_sizes = dict(keys_df.groupBy("range").count().collect())
        offsets = list(
            accumulate(
                (range_sizes.get(i, 0) for i in range(len(edges) + 1)), initial=0
            )
        )

        split_size, remainder = divmod(offsets[-1], n_splits)
        boundary_positions = [
            i * split_size + min(i, remainder) - 1 for i in range(1, n_splits)
        ]
        boundary_ranges = [
            bisect_right(offsets, position) - 1 for position in boundary_positions
        ]
        index_in_range = F.expr(
            "row_number() OVER (PARTITION BY range ORDER BY key) - 1"
        )
        boundaries_df = (
            keys_df.where(col("range").isin(boundary_ranges))
            .withColumn(
                "position",
                get(array_literal(offsets, "bigint"), "range") + index_in_range,
            )
            .where(col("position").isin(boundary_positions))
        )
        return sorted(row.key for row in boundaries_df.collect())


def last_keys(df: DataFrame, key: str, n_splits: int, by: str) -> DataFrame:
    """Return the maximum key of each split as ``last_keys``, per ``by`` group.

    Each group is split as in :func:`find_boundary_keys`.
    """
    keys_df = df.select(column(by).alias("owner"), column(key).alias("key"))
    numbered_df = OrderedRows.of(keys_df, "key", ["owner"]).running_sums({"n": "1"})
    split_size = f"(n_total DIV {n_splits})"
    remainder = f"n_total % {n_splits}"
    boundary_positions = ", ".join(
        f"{i} * {split_size} + least({i}, {remainder})" for i in range(1, n_splits + 1)
    )
    grouped_boundaries = numbered_df.where(f"n IN ({boundary_positions})").groupBy(
        "owner"
    )
    return grouped_boundaries.agg(sort_array(collect_list("key"))).toDF(by, "last_keys")
