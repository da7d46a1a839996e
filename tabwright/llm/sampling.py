"""Bounded, deterministic stratified sampling of labelled texts for classifier training."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from tabwright.sources.tables import collect_at_most, create_local_table
from tabwright.sources.workspace import Stage

MAX_LABELS = 4096
BYTES_PER_SHARD = 4 << 20
_N_HASH_BUCKETS = 1 << 40


@dataclass(frozen=True)
class Sample:
    """Sampled rows with ``text``, ``label``, an inverse-probability ``weight``, and ``draw``.

    ``draw`` is a hash of the text, used to order and shard rows identically on any cluster.
    """

    rows: DataFrame
    bytes_by_label: dict

    @classmethod
    def draw(cls, examples: DataFrame, rows_per_label: int, stage: Stage) -> "Sample":
        """Sample about ``rows_per_label`` rows per label (all if fewer), then deduplicate."""
        return cls._of(
            _downsample_by_label(_with_sampling_hash(examples), rows_per_label), stage
        )

    @classmethod
    def draw_by_key(
        cls, texts: DataFrame, labels: DataFrame, rows_per_label: int, stage: Stage
    ) -> "Sample":
        """Like :meth:`draw`, for two tables joined on ``key``. Only sampled texts are shuffled.

        Labels are joined to the text hashes. The sampled hashes, about ``rows_per_label`` per
        label, are then broadcast-joined back to the texts. Duplicate ``labels`` rows count once.
        """
        texts = _with_sampling_hash(texts)
        labelled_hashes = (
            texts.select("key", "draw").join(labels.distinct(), "key").drop("key")
        )
        sampled_hashes = stage(
            _downsample_by_label(labelled_hashes, rows_per_label).distinct()
        )
        return cls._of(texts.drop("key").join(broadcast(sampled_hashes), "draw"), stage)

    @classmethod
    def _of(cls, sampled_df: DataFrame, stage: Stage) -> "Sample":
        rows = stage(sampled_df.dropDuplicates(["draw", "label"]))
        return cls(
            rows, dict(rows.groupBy("label").agg(F.sum(octet_length("text"))).collect())
        )

    def sharded(self) -> DataFrame:
        """Return the rows with a ``shard`` column, targeting ``BYTES_PER_SHARD`` per shard."""
        n_shards = max(
            math.ceil(sum(self.bytes_by_label.values()) / BYTES_PER_SHARD), 1
        )
        return self.rows.withColumn("shard", pmod(xxhash64("draw"), lit(n_shards)))


def _with_sampling_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("draw", xxhash64("text"))


def _downsample_by_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample rows by a hash of ``draw`` and ``label``, and add their sampling ``weight``."""
    counts = collect_at_most(df.groupBy("label").count(), MAX_LABELS)
    if counts is None:
        raise ValueError(f"a text classifier takes at most {MAX_LABELS} labels")
    schema = StructType([df.schema["label"]]).add("weight", "double")
    weights = [(label, max(n / rows_per_label, 1.0)) for label, n in counts]
    weighted_df = df.join(
        broadcast(create_local_table(df.sparkSession, weights, schema)), "label"
    )
    hash_bucket = pmod(xxhash64("draw", "label"), lit(_N_HASH_BUCKETS))
    return weighted_df.where(hash_bucket * col("weight") < _N_HASH_BUCKETS)
