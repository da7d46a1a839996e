"""Equi-joins that handle data skew by salting hot keys."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, row_number
from pyspark.sql.types import StructType

from tabwright.functions.columns import column, columns, quoted
from tabwright.functions.missing import is_floating
from tabwright.session import shuffle_width, run_concurrently
from tabwright.sources.tables import create_local_table

_PROBED_SHARE = 0.01
# Smaller salt buckets do not justify replicating the other side, and are too small to estimate
# from the sample.
_MIN_ROWS_PER_PIECE = 2000


def hot_keys(df: DataFrame, key: str) -> dict:
    """Map each key that would overload a task to the number of salt buckets it needs.

    A bucket holds half the rows of a balanced partition, so there are at most twice as many hot
    keys as shuffle partitions. Sizes are estimated from a sample, which affects only the load
    balance of a join and never its result.
    """
    max_hot_keys = 2 * shuffle_width(df.sparkSession)
    sample_df = (
        df.select(column(key).alias("key")).dropna().sample(_PROBED_SHARE, seed=0)
    )
    top_keys_df = (
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .limit(max_hot_keys + 1)
    )
    counts = dict(top_keys_df.collect())
    bucket_size = max(
        counts.pop(None, 0) / max_hot_keys, _MIN_ROWS_PER_PIECE * _PROBED_SHARE
    )
    return {
        value: math.ceil(n / bucket_size)
        for value, n in counts.items()
        if n > bucket_size
    }


def compute_salt_counts(n_left: int, n_right: int, n_tasks: int) -> tuple[int, int]:
    """Scale both sides' salt counts down proportionally so their product is at most ``n_tasks``."""
    scale = min(math.sqrt(n_tasks / (n_left * n_right)), 1)
    n_smaller = max(math.floor(min(n_left, n_right) * scale), 1)
    n_larger = min(max(n_left, n_right), n_tasks // n_smaller)
    return (n_smaller, n_larger) if n_left < n_right else (n_larger, n_smaller)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot: Mapping | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting hot keys; ``how`` is ``left`` or ``inner``.

    Pass ``hot`` from :func:`hot_keys` on a cheaper table with the same keys to avoid a scan.
    Set ``distinct`` to deduplicate ``rows``. Unlike joining ``rows.distinct()``, this shuffles
    only the rows of hot keys twice, and scans ``rows`` a second time if there are hot keys.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    hot = hot_keys(rows, key) if hot is None else hot
    if distinct and hot:
        rows = _deduplicate_hot_keys(rows, key, hot)
    return _salted_join(rows, lookup_df, key, how, hot, {}, distinct_left=distinct)


def skew_inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side."""
    hot_key_jobs = [partial(hot_keys, side, key) for side in (left, right)]
    return _salted_join(
        left, right, key, "inner", *run_concurrently(left.sparkSession, *hot_key_jobs)
    )


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    max_delay: timedelta,
) -> DataFrame:
    """Join each row to rows with the same key that follow within ``max_delay``, bounds inclusive.

    ``time_cols`` names the timestamp column of each side. Rows are binned into time buckets of
    length ``max_delay`` and matched only within the same or adjacent buckets, which avoids a
    Cartesian product of all rows of a long-lived key.
    """
    bucket_micros = max_delay // timedelta(microseconds=1)
    start, end = (f"unix_micros({quoted(name)})" for name in time_cols)

    def build_join_key(timestamp: str) -> str:
        return f"struct({quoted(key)}, {timestamp} - pmod({timestamp}, {bucket_micros}) AS _period)"

    left = earlier_df.withColumn("_meeting", expr(build_join_key(start)))
    join_keys = expr(
        f"explode(array({build_join_key(end)}, {build_join_key(f'{end} - {bucket_micros}')}))"
    )
    right = later_df.withColumn("_meeting", join_keys).drop(key)
    candidates_df = skew_inner_join(left, right, "_meeting")
    return candidates_df.where(f"{end} - {start} BETWEEN 0 AND {bucket_micros}").drop(
        "_meeting"
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot_left: Mapping,
    hot_right: Mapping,
    distinct_left: bool = False,
) -> DataFrame:
    """Join with each side's hot keys salted, replicating the other side's matching rows per salt."""

    def join(left_df: DataFrame, right_df: DataFrame, on: list[str]) -> DataFrame:
        return (_distinct_for_join(left_df, on) if distinct_left else left_df).join(
            right_df, on, how
        )

    if not hot_left and not hot_right:
        return join(left, right, [key])
    schema = (
        StructType()
        .add(key, left.schema[key].dataType)
        .add("_left_pieces", "integer")
        .add("_right_pieces", "integer")
    )
    n_tasks = shuffle_width(left.sparkSession)
    all_hot_keys = {*hot_left, *hot_right}
    salt_counts = [
        (k, *compute_salt_counts(hot_left.get(k, 1), hot_right.get(k, 1), n_tasks))
        for k in all_hot_keys
    ]
    salt_counts_df = broadcast(
        create_local_table(left.sparkSession, salt_counts, schema)
    )
    # A side without hot keys has a constant salt, which would only widen the rows to be sorted.
    salt_cols = [
        f"_{side}_piece"
        for side, keys in [("left", hot_left), ("right", hot_right)]
        if keys
    ]

    def add_salt_columns(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Unlike a random salt, a row hash is deterministic across task retries.
        salt = pmod(F.hash(*columns(df.columns)), expr(f"coalesce(_{side}_pieces, 1)"))
        other_salts = expr(
            f"explode(sequence(0, coalesce(_{other_side}_pieces, 1) - 1))"
        )
        salt_exprs = {f"_{side}_piece": salt, f"_{other_side}_piece": other_salts}
        return df.join(salt_counts_df, key, "left").select(
            *columns(df.columns), *(salt_exprs[name].alias(name) for name in salt_cols)
        )

    joined_df = join(
        add_salt_columns(left, "left", "right"),
        add_salt_columns(right, "right", "left"),
        [key, *salt_cols],
    )
    return joined_df.drop(*salt_cols)


def _deduplicate_hot_keys(df: DataFrame, key: str, hot: Mapping) -> DataFrame:
    """Deduplicate hot-key rows before the join shuffle, since identical rows get the same salt."""
    schema = StructType().add(key, df.schema[key].dataType)
    hot_keys_df = broadcast(
        create_local_table(df.sparkSession, [(k,) for k in hot], schema)
    )
    return df.join(hot_keys_df, key, "anti").unionByName(
        df.join(hot_keys_df, key, "semi").distinct()
    )


def _distinct_for_join(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, reusing the shuffle and sort that a join on ``join_keys`` already needs.

    An aggregation would need another shuffle, or a hash table in addition to the sort.
    """
    value_cols = [name for name in df.columns if name not in join_keys]
    dedup_window = Window.partitionBy(*columns([*join_keys, *value_cols])).orderBy(
        *columns(join_keys)
    )
    numbered_df = df.repartition(*columns(join_keys)).withColumn(
        "_copy", row_number().over(dedup_window)
    )
    # -0.0 equals 0.0. Adding zero normalizes both to 0.0, so it does not matter which one is kept.
    normalized_floats = {
        name: column(name) + lit(0).cast(df.schema[name].dataType)
        for name in value_cols
        if is_floating(df, name)
    }
    return numbered_df.where("_copy = 1").drop("_copy").withColumns(normalized_floats)
