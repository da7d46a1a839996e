"""Feature specification: a model's terms, their scaling and their source columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, lit

from tabwright.functions.columns import column, quoted
from tabwright.functions.missing import is_finite_array
from tabwright.models.blocks import Block
from tabwright.operators.encoding import code_column, decode_one_hot_vector

if TYPE_CHECKING:
    # Features are serialized to every task, along with any class referenced in their annotations.
    from tabwright.operators.encoding import Vocabulary


@dataclass(frozen=True)
class Features:
    """The terms of a model: the intercept, numeric columns, then one indicator per category code.

    Attributes:
        numeric: The numeric columns, or names for the elements of ``matrix``.
        coded: Category code columns, each paired with its cardinality. Indicators are never
            materialized; rows store only the codes.
        matrix: An array column that holds the numeric features.
        one_hot: A one-hot encoded vector column to use instead of the code columns.
        discrete: Whether many rows have the same features, as with ratings or rounded
            measurements. If true, a shuffle deduplicates and counts the rows, and training scans
            only the distinct ones. This affects the cost of a fit but never its optimum.
        mean, divisor: One value per non-intercept term. If set, they standardize the terms.
    """

    numeric: Sequence[str] = ()
    coded: Sequence[tuple[str, int]] = ()
    matrix: str | None = None
    one_hot: str | None = None
    discrete: bool = False
    mean: Sequence[float] | None = None
    divisor: Sequence[float] | None = None

    @classmethod
    def of(
        cls, numeric: Sequence[str], vocabulary: "Vocabulary", **options
    ) -> "Features":
        """Build features from the numeric columns and all columns encoded by ``vocabulary``."""
        coded = [(code_column(name), size) for name, size in vocabulary.sizes.items()]
        return cls(numeric, coded, **options)

    @property
    def width(self) -> int:
        """The number of terms, excluding the intercept."""
        return len(self.numeric) + sum(size for _, size in self.coded)

    @property
    def terms(self) -> list[str]:
        """The term names, starting with the intercept."""
        indicators = [
            f"{name}={code}" for name, size in self.coded for code in range(size)
        ]
        return ["intercept", *self.numeric, *indicators]

    @property
    def columns(self) -> list[str]:
        """The names of the source columns."""
        numeric = [self.matrix] if self.matrix else self.numeric
        return [*numeric, *([self.one_hot] if self.one_hot else dict(self.coded))]

    @property
    def numbers(self) -> list[str]:
        """The SQL expression for each numeric term."""
        if self.matrix:
            return [
                f"get({quoted(self.matrix)}, {i})" for i in range(len(self.numeric))
            ]
        return [quoted(name) for name in self.numeric]

    @property
    def codes(self) -> list[Column]:
        """The code expression for each categorical column; null where the code is missing."""
        if self.one_hot:
            return decode_one_hot_vector(self.one_hot, [size for _, size in self.coded])
        return [column(name) for name, _ in self.coded]

    @property
    def inputs(self) -> tuple[Column, Column]:
        """The array columns for :meth:`block`: ``numbers`` (values) and ``hot`` (one-hot indices).

        A ``matrix`` array of the wrong length is treated as all null.
        """
        n_numeric = len(self.numeric)
        numeric_sql = f"array({', '.join(self.numbers)})"
        if self.matrix:
            matrix = quoted(self.matrix)
            nulls = f"array_repeat(NULL, {n_numeric})"
            numeric_sql = f"if(size({matrix}) = {n_numeric}, {matrix}, {nulls})"
        offset, hot_indices = n_numeric + 1, []
        for code, (_, size) in zip(self.codes, self.coded):
            hot_indices.append(coalesce(code + offset, lit(self.width + 1)))
            offset += size
        return (
            expr(f"cast({numeric_sql} AS array<double>)").alias("numbers"),
            array(*hot_indices).cast("array<int>").alias("hot"),
        )

    @property
    def is_complete(self) -> Column:
        """A predicate that is true when all numeric features are non-null and finite."""
        return (
            is_finite_array(self.inputs[0], len(self.numeric))
            if self.numeric
            else lit(True)
        )

    def scale(self, sums: np.ndarray) -> np.ndarray:
        """Standardize raw terms, or their weighted sums, along the first axis."""
        if self.mean is None:
            return sums
        by_term = sums.T
        scaled = (by_term[..., 1:] - by_term[..., :1] * self.mean) / self.divisor
        return np.concatenate([by_term[..., :1], scaled], axis=-1).T

    def raw_weights(self, weights: Sequence[float]) -> np.ndarray:
        """Convert weights for standardized terms into equivalent weights for unscaled terms."""
        weights = np.asarray(weights, dtype=float)
        if self.mean is None:
            return weights
        slopes = weights[1:] / self.divisor
        return np.concatenate([[weights[0] - slopes @ self.mean], slopes])

    def block(self, numbers: pa.ListArray, hot: pa.ListArray) -> Block:
        """Convert the Arrow arrays of :attr:`inputs` into a block. Numeric nulls become NaN."""
        n_rows = len(numbers)
        n_numeric = len(self.numeric)
        dense = np.ones((n_rows, n_numeric + 1))
        dense[:, 1:] = (
            numbers.flatten().to_numpy(zero_copy_only=False).reshape(n_rows, n_numeric)
        )
        hot_indices = hot.flatten().to_numpy().reshape(n_rows, len(self.coded))
        return Block(dense, hot_indices, self.width + 1)
