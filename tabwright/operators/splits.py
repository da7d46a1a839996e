"""Train/test splits and folds. Each depends only on a unique row key, never on storage order.

Computing a split takes a few aggregations. Applying it is a column expression with no shuffle.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from tabwright.functions.columns import column, bucket_index, quoted
from tabwright.operators.ordered import find_boundary_keys, last_keys
from tabwright.sources.tables import spread

# Approximate limit on the prefix counts collected per seed in each pass of the cutoff search.
COUNTS_PER_PASS = 1 << 14
# Search margin around the expected cutoff in the first pass.
STANDARD_ERRORS = 5.0
_DIGEST_LENGTH = 32


@dataclass(frozen=True)
class Holdout:
    """A split whose test rows are those with the smallest MD5 digests of ``<seed>:<key>``."""

    key: str
    seed: int
    last_prefix: str
    n_train: int
    n_test: int

    @property
    def is_test(self) -> Column:
        """Boolean column that is true for test rows."""
        return _digest_up_to(self.key, self.seed, self.last_prefix)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows."""
        return df.where(~self.is_test)

    def test(self, df: DataFrame) -> DataFrame:
        """Return the test rows."""
        return df.where(self.is_test)


class _DigestRange(NamedTuple):
    """An inclusive range of digest prefixes, ``low`` to ``high``, with its estimated row count."""

    low: str
    high: str
    n_rows: float

    @property
    def digits(self) -> int:
        """The longest prefix length to group by within the ``COUNTS_PER_PASS`` limit."""
        if self.n_rows <= COUNTS_PER_PASS:
            return _DIGEST_LENGTH
        n_prefixes = int(self.high, 16) - int(self.low, 16) + 1
        return len(self.low) + math.floor(math.log(COUNTS_PER_PASS / n_prefixes, 16))


def find_holdouts(
    df: DataFrame, key: str, test_size: float, seeds: Iterable[int]
) -> list[Holdout]:
    """Return one split per seed, each with exactly ``ceil(test_size * n)`` test rows.

    Digests are uniformly distributed, so the cutoff lies in a narrow range around ``test_size``.
    One pass for all seeds counts the rows below that range and per digest prefix within it. This
    finds the cutoff for millions of rows. Larger tables need another pass over the prefix that
    contains it.
    """
    test_fraction = _parse_test_fraction(test_size)
    n_rows = df.count()
    n_test = math.ceil(test_fraction * n_rows)
    margin = (
        STANDARD_ERRORS * math.sqrt(n_rows * test_fraction * (1 - test_fraction)) + 1
    ) / max(n_rows, 1)
    initial_range = _DigestRange(
        _prefix_at_fraction(test_fraction - margin),
        _prefix_at_fraction(test_fraction + margin),
        2 * margin * n_rows,
    )
    cutoffs = dict.fromkeys(seeds, "")
    ranges = dict.fromkeys(cutoffs, initial_range) if n_rows else {}
    while ranges:
        counts_by_seed = _count_by_prefix(df, key, ranges)
        ranges = {}
        for seed, counts in counts_by_seed.items():
            running_totals = zip(
                sorted(counts), accumulate(counts[prefix] for prefix in sorted(counts))
            )
            prefix, running_total = next(
                (entry for entry in running_totals if entry[1] >= n_test), ("", 0)
            )
            if not prefix:
                ranges[seed] = _DigestRange("0", "f", n_rows)
            elif running_total == n_test:
                cutoffs[seed] = prefix
            elif len(prefix) < _DIGEST_LENGTH:
                ranges[seed] = _DigestRange(prefix, prefix, counts[prefix])
            else:
                raise ValueError(f"cannot split to an exact size: {key} is not unique")
    return [
        Holdout(key, seed, cutoff, n_rows - n_test, n_test)
        for seed, cutoff in cutoffs.items()
    ]


def find_holdout(df: DataFrame, key: str, test_size: float, seed: int = 0) -> Holdout:
    """Return the split for a single seed. See :func:`find_holdouts`."""
    return find_holdouts(df, key, test_size, [seed])[0]


def train_test_split(
    df: DataFrame, key: str, test_size: float, seed: int = 0
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(test_size * n)`` rows, without stratification."""
    return df.withColumn("is_test", find_holdout(df, key, test_size, seed).is_test)


def stable_split(df: DataFrame, key: str, test_size: float, seed: int = 0) -> DataFrame:
    """Add ``is_test``, true for about ``test_size`` of the rows and stable as rows are added."""
    return df.withColumn(
        "is_test",
        _digest_up_to(key, seed, _prefix_at_fraction(_parse_test_fraction(test_size))),
    )


def split_balance(
    df: DataFrame, holdouts: Sequence[Holdout], label: str = "label"
) -> DataFrame:
    """Return size, class balance and overlap with the first split, per ``seed`` and ``side``."""
    assignments = [
        struct(lit(h.seed).alias("seed"), h.is_test.alias("is_test")) for h in holdouts
    ]
    n_positive = count_if(column(label) == 1)
    return (
        spread(df, holdouts[0].key)
        .select(column(label), array(*assignments).alias("_sides"))
        .selectExpr(
            quoted(label), "_sides[0].is_test AS first_is_test", "inline_outer(_sides)"
        )
        .groupBy("seed", expr("if(is_test, 'test', 'train') AS side"))
        .agg(
            count("*").alias("n_rows"),
            n_positive.alias("n_positive"),
            (n_positive / count("*")).alias("positive_share"),
            expr("count_if(is_test = first_is_test) AS n_shared"),
        )
    )


def kfold_assign(
    df: DataFrame, key: str, folds: int = 5, by: str | None = None
) -> DataFrame:
    """Add ``fold``, contiguous in key order. The first ``n mod folds`` folds get one extra row.

    ``by`` names a low-cardinality column to stratify on: folds are assigned within each value.
    """
    if folds < 1:
        raise ValueError(f"folds must be positive, not {folds}")
    if by is not None:
        boundaries = broadcast(last_keys(df, key, folds, by).toDF("_owner", "_ends"))
        fold_sql = " + ".join(
            f"if({quoted(key)} > get(_ends, {n}), 1, 0)" for n in range(folds)
        )
        joined = df.join(boundaries, column(by).eqNullSafe(col("_owner")))
        return joined.withColumn("fold", expr(fold_sql)).drop("_owner", "_ends")
    key_type = df.schema[key].dataType.simpleString()
    return df.withColumn(
        "fold", bucket_index(quoted(key), find_boundary_keys(df, key, folds), key_type)
    )


def _parse_test_fraction(test_size: float) -> Fraction:
    """Parse as an exact fraction, so 7% of 100 rows is 7, not the ceiling of 7.000000000000001."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    return Fraction(str(test_size))


def _digest(key: str, seed: int) -> str:
    return f"md5(concat_ws(':', '{seed:d}', {quoted(key)}))"


def _digest_up_to(key: str, seed: int, last_prefix: str) -> Column:
    # 'g' sorts after every hex digit, so this includes all digests that start with the prefix.
    return expr(f"{_digest(key, seed)} < '{last_prefix}g'")


def _prefix_at_fraction(fraction: Fraction | float) -> str:
    """Return the hex prefix at the given fraction of the hash space."""
    return f"{min(max(math.floor(fraction * 16**12), 0), 16**12 - 1):012x}"


def _count_by_prefix(
    df: DataFrame, key: str, ranges: dict[int, _DigestRange]
) -> dict[int, dict[str, int]]:
    """Count rows per prefix in each seed's range. Rows below the range are counted under ``""``."""
    digests = ", ".join(
        f"""named_struct('seed', {seed}, 'digest', {_digest(key, seed)}, 'digits', {digest_range.digits},
            'low', '{digest_range.low[: digest_range.digits]}', 'high', '{digest_range.high[: digest_range.digits]}g')"""
        for seed, digest_range in ranges.items()
    )
    counts_df = (
        (spread(df, key) if len(ranges) > 1 else df)
        .selectExpr(f"inline(array({digests}))")
        .where("digest < high")
        .groupBy("seed", expr("if(digest < low, '', left(digest, digits)) AS prefix"))
        .count()
    )
    counts = {seed: {} for seed in ranges}
    for seed, prefix, n_rows in zip(*counts_df.toArrow().to_pydict().values()):
        counts[seed][prefix] = n_rows
    return counts
