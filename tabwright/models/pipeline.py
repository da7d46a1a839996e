"""A ``pyspark.ml`` estimator combining encoder, scaler and classifier, with model persistence."""

import json
from collections.abc import Sequence
from dataclasses import fields, replace

import numpy as np
from pyspark import ml
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabwright.models.base import Classifier, Model
from tabwright.models.features import Features
from tabwright.models.kernel import KernelModel
from tabwright.models.linear import DiscriminantModel, LogisticModel
from tabwright.models.tree import TreeModel
from tabwright.operators.encoding import Vocabulary, code_column
from tabwright.sources.tables import create_local_table
from tabwright.sources.workspace import join_path

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (Features, LogisticModel, DiscriminantModel, KernelModel, TreeModel)
}


class ClassifierPipeline(ml.Estimator):
    """Encodes categories, standardizes features and fits a classifier on the same dataset.

    It can be used alone or as a stage of a ``pyspark.ml.Pipeline``.

    Args:
        classifier: The classifier to fit in the final step.
        numeric: The numeric feature columns.
        categories: The columns to one-hot encode, or a previously fitted vocabulary.
        scale: Whether to standardize by the training mean and population standard deviation.
        label: The label column, with class indices from 0 to ``n_classes - 1``.
    """

    def __init__(
        self,
        classifier: Classifier,
        numeric: Sequence[str] = (),
        categories: Sequence[str] | Vocabulary = (),
        scale: bool = True,
        label: str = "label",
        n_classes: int = 2,
    ):
        super().__init__()
        self.classifier = classifier
        self.numeric = numeric
        self.categories = categories
        self.scale = scale
        self.label = label
        self.n_classes = n_classes

    def _fit(self, dataset: DataFrame) -> "FittedPipeline":
        vocabulary = self._vocabulary(dataset)
        features = Features(self.numeric)
        if vocabulary is not None:
            dataset = vocabulary.encode(dataset, reject_unseen=False)
            features = Features.of(self.numeric, vocabulary)
        model = self.classifier.fit(
            dataset, features, self.label, self.n_classes, self.scale
        )
        return FittedPipeline(model, vocabulary)

    def _vocabulary(self, dataset: DataFrame) -> Vocabulary | None:
        if isinstance(self.categories, Vocabulary):
            return self.categories
        return Vocabulary.fit(dataset, self.categories) if self.categories else None


class FittedPipeline(ml.Model, MLWritable, MLReadable):
    """A fitted model and its category vocabulary. The model's features store the scaling.

    ``transform`` scores raw rows, encoding a missing or unseen category as all zeros. ``save``
    writes the model as JSON, and the vocabulary and any tree nodes as Parquet.
    """

    def __init__(self, model: Model, vocabulary: Vocabulary | None = None):
        super().__init__()
        self.model = model
        self.vocabulary = vocabulary

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.vocabulary is None:
            return self.model.transform(dataset)
        scored_df = self.model.transform(
            self.vocabulary.encode(dataset, reject_unseen=False)
        )
        return scored_df.drop(*map(code_column, self.vocabulary.sizes))


class _Writer(MLWriter):
    def __init__(self, pipeline: FittedPipeline):
        super().__init__()
        self.pipeline = pipeline

    def saveImpl(self, path: str) -> None:
        model = self.pipeline.model
        vocabulary = self.pipeline.vocabulary
        if isinstance(model, TreeModel):
            model.node_table().write.parquet(join_path(path, "nodes"))
            model = replace(model, nodes=None)
        if vocabulary is not None:
            vocabulary.save(join_path(path, "vocabulary"))
        metadata = {
            "class": f"{__name__}.{FittedPipeline.__name__}",
            "model": json.dumps(model, default=_to_json),
            "hasVocabulary": vocabulary is not None,
        }
        meta_df = create_local_table(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        )
        meta_df.write.text(join_path(path, "metadata"))


class _Reader(MLReader):
    def load(self, path: str) -> FittedPipeline:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        vocabulary = None
        if metadata["hasVocabulary"]:
            vocabulary = Vocabulary.load(
                self.sparkSession, join_path(path, "vocabulary")
            )
        model = json.loads(metadata["model"], object_hook=_from_json)
        if isinstance(model, TreeModel):
            model = replace(
                model, nodes=self.sparkSession.read.parquet(join_path(path, "nodes"))
            )
        return FittedPipeline(model, vocabulary)


def _to_json(part) -> dict:
    if isinstance(part, np.ndarray):
        values = part.ravel().tolist()
        return {
            "kind": "array",
            "dtype": part.dtype.name,
            "shape": part.shape,
            "values": values,
        }
    return {"kind": type(part).__name__} | {
        f.name: getattr(part, f.name) for f in fields(part)
    }


def _from_json(entry: dict):
    type_name = entry.pop("kind")
    if type_name == "array":
        return np.array(entry["values"], entry["dtype"]).reshape(entry["shape"])
    return _SERIALIZABLE_CLASSES[type_name](**entry)
