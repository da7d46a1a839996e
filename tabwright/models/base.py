"""Abstract base classes for classifiers and fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from tabwright.models.blocks import Block
from tabwright.models.features import Features
from tabwright.models.training import TrainingSet


class Model(ABC):
    """A fitted classifier."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class index and the underlying scores."""


class BlockModel(Model):
    """A model whose size is independent of the row count, so tasks can apply it to blocks."""

    @abstractmethod
    def hits(self, block: Block) -> np.ndarray:
        """Return a mask of the correctly predicted rows in a labelled block."""

    @abstractmethod
    def margins(self, block: Block) -> np.ndarray:
        """Return a binary decision score per row. Higher scores mean class 1 is more likely."""

    @classmethod
    def margins_of(cls, models: Sequence[Self], block: Block) -> Sequence[np.ndarray]:
        """Compute :meth:`margins` for each model. Subclasses share work between models."""
        return [model.margins(block) for model in models]


class Classifier(ABC):
    """An estimator that holds the hyperparameters used to fit a model."""

    @abstractmethod
    def fit_subsets(self, training: TrainingSet) -> list[Model]:
        """Fit one model per subset of ``training``."""

    @classmethod
    def fit_grid(
        cls, candidates: Sequence[Self], training: TrainingSet
    ) -> list[list[Model]]:
        """Run :meth:`fit_subsets` for each candidate. Subclasses share passes between candidates."""
        return [candidate.fit_subsets(training) for candidate in candidates]

    def fit(
        self,
        df: DataFrame,
        features: Features,
        label: str = "label",
        n_classes: int = 2,
        scale: bool = False,
    ) -> Model:
        """Fit one model on all rows of ``df``, standardizing features first if ``scale`` is set."""
        with TrainingSet(df, features, label=label, n_classes=n_classes) as training:
            return self.fit_subsets(training.standardized() if scale else training)[0]
