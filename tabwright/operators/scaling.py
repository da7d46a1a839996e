"""Standardization by mean and population standard deviation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, posexplode, stddev_pop, when

from tabwright.functions.columns import column, columns
from tabwright.functions.missing import is_finite
from tabwright.sources.tables import create_local_table


def scaler_statistics(df: DataFrame, values: Column, width: int) -> DataFrame:
    """Compute ``n_values``, ``mean``, ``deviation`` and ``divisor`` for each array ``position``.

    Non-finite elements are skipped individually. A constant position has deviation 0 and
    divisor 1. A position with no finite elements has a null mean, deviation and divisor.
    """
    is_constant = F.min("value") == F.max("value")
    stats = (
        df.select(posexplode(values).alias("position", "value"))
        .where(is_finite(col("value")))
        .groupBy("position")
        .agg(
            count("*").alias("n_values"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("deviation"),
        )
    )
    positions = create_local_table(df.sparkSession, zip(range(width)), "position int")
    return positions.join(stats, "position", "left").selectExpr(
        "position",
        "coalesce(n_values, 0) AS n_values",
        "mean",
        "deviation",
        "if(deviation = 0, 1, deviation) AS divisor",
    )


def standard_scale(df: DataFrame, names: Sequence[str], fit_on: DataFrame) -> DataFrame:
    """Standardize the named columns using ``fit_on`` statistics. Non-finite values become null."""
    values = array(*columns(names)).cast("array<double>")
    scaled = {}
    for row in scaler_statistics(fit_on, values, len(names)).collect():
        name = names[row.position]
        value = column(name).cast("double")
        scaled[name] = when(is_finite(value), (value - row.mean) / row.divisor)
    return df.withColumns(scaled)
