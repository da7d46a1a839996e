"""Save and load fitted models as Parquet tables for reuse across runs.

Model parameters are stored as named arrays, one per row, in NumPy's ``.npy`` format. Nothing is
pickled, so loading a model cannot execute arbitrary code.
"""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tabwright.sources.tables import create_local_table
from tabwright.sources.workspace import join_path

_PARAMETERS_SCHEMA = "kind string, name string, content binary"


def write_parameters(
    spark: SparkSession, model_dir: str, model_class: type, **parameters: ArrayLike
) -> None:
    """Write the parameters of a ``model_class`` model. Fails if a model already exists there."""
    rows = [
        (model_class.__name__, name, _serialize_array(value))
        for name, value in parameters.items()
    ]
    create_local_table(spark, rows, _PARAMETERS_SCHEMA).coalesce(1).write.parquet(
        join_path(model_dir, "parameters")
    )


def read_parameters(
    spark: SparkSession, model_dir: str, model_class: type
) -> dict[str, np.ndarray]:
    """Read the parameters saved by :func:`write_parameters` for a ``model_class`` model."""
    rows = (
        spark.read.schema(_PARAMETERS_SCHEMA)
        .parquet(join_path(model_dir, "parameters"))
        .collect()
    )
    if {row.kind for row in rows} != {model_class.__name__}:
        raise ValueError(f"{model_dir} does not hold a {model_class.__name__}")
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }


def _serialize_array(value: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()
