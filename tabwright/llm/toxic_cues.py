"""Derive word-level toxicity labels from document-level labels (weak supervision).

A cue is a word or word prefix that occurs far more often in toxic documents than in clean ones.
Occurrences are deduplicated by context, so repeated lines and near-duplicates count only once.
A cue is kept if it is statistically significant, or if it is the top-scoring cue in several toxic
documents. In toxic documents, words that match such a cue are labelled toxic.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
)

from tabwright.llm import arrays, tasks
from tabwright.llm.crf import PREFIX_LENGTHS, SPANS_TYPE, prefix_hashes, mask_to_spans
from tabwright.llm.sampling import Sample
from tabwright.llm.words import Alphabet, LocatedWords
from tabwright.sources.tables import spread
from tabwright.sources.workspace import Stage

_MIN_LIFT = 20
_MIN_DOCUMENTS = 2
# Log-likelihood ratio threshold. About one in ten million cues reaches it by chance.
_DECISIVE_EVIDENCE = 16


def with_cue_spans(sample: Sample, max_cues: int, stage: Stage) -> DataFrame:
    """Return the rows of a sample labelled 0/1, with a ``spans`` column marking toxic words."""
    clean_bytes, toxic_bytes = (
        sample.bytes_by_label.get(label, 0) + 1 for label in (0, 1)
    )
    cues = _build_lexicon(
        spread(sample.rows, "draw"),
        toxic_bytes / (toxic_bytes + clean_bytes),
        max_cues,
        stage,
    )
    df = sample.rows.withColumn("toxic_text", when(col("label") == 1, col("text")))
    tag_spans = partial(_tag_cue_spans, alphabet=Alphabet(), cues=cues)
    return tasks.with_computed_columns(
        df, "toxic_text", tag_spans, f"spans {SPANS_TYPE}"
    ).drop("toxic_text")


def _build_lexicon(
    df: DataFrame, toxic_fraction: float, max_cues: int, stage: Stage
) -> pd.Index:
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    n_total = expr("n_toxic + n_clean")
    has_min_lift = n_toxic / toxic_fraction >= _MIN_LIFT * n_clean / (
        1 - toxic_fraction
    )
    llr = n_toxic * log(n_toxic / n_total / toxic_fraction)
    llr += n_clean * log(greatest(n_clean, lit(1)) / n_total / (1 - toxic_fraction))

    partial_counts = df.mapInArrow(_count_cues, "cue long, n_toxic long, n_clean long")
    counts = partial_counts.groupBy("cue").agg(
        *(F.sum(c).alias(c) for c in ("n_toxic", "n_clean"))
    )
    high_lift_cues = counts.where(has_min_lift & (n_toxic >= _MIN_DOCUMENTS))
    candidates = high_lift_cues.orderBy(llr.desc(), "cue").limit(max_cues).toArrow()

    find_occurrences = partial(
        _find_cue_occurrences,
        alphabet=Alphabet(),
        cues=pd.Index(candidates["cue"].to_numpy()),
        n_clean=candidates["n_clean"].to_numpy(),
    )
    schema = "draw long, cue long, surroundings long, n_clean long"
    occurrences = stage(
        tasks.map_slices(df.where("label = 1"), find_occurrences, schema)
    )
    scored_cues = (
        occurrences.groupBy("cue", "n_clean", "surroundings")
        .agg(F.min("draw").alias("draw"))
        .groupBy("cue", "n_clean")
        .agg(count("*").alias("n_toxic"), count_distinct("draw").alias("n_documents"))
        .where(has_min_lift & (col("n_documents") >= _MIN_DOCUMENTS))
        .select("cue", llr.alias("evidence"))
    )
    top_cue = F.max(struct("evidence", "cue"))["cue"].alias("cue")
    top_cue_counts = (
        occurrences.join(scored_cues, "cue")
        .groupBy("draw")
        .agg(top_cue)
        .groupBy("cue")
        .count()
    )
    significant_cues = scored_cues.where(col("evidence") >= _DECISIVE_EVIDENCE).select(
        "cue"
    )
    lexicon = significant_cues.union(
        top_cue_counts.where(col("count") >= _MIN_DOCUMENTS).select("cue")
    )
    return pd.Index(np.unique(lexicon.toArrow()["cue"].to_numpy()))


def _extract_cues(words: LocatedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return all word and prefix hashes, and the index of the word each one came from."""
    cues = [words.hashes]
    word_indices = [np.arange(len(words.hashes))]
    for length, hashes in zip(PREFIX_LENGTHS, prefix_hashes(words)):
        word_indices.append(np.flatnonzero(words.ends - words.starts >= length))
        cues.append(hashes[word_indices[-1]])
    return np.concatenate(cues).view(np.int64), np.concatenate(word_indices)


def _count_cues(batches):
    alphabet = Alphabet()
    for batch in batches:
        for row_slice in tasks.text_slices(batch["text"], 4 * tasks.SLICE_BYTES):
            words = alphabet.words(batch["text"][row_slice])
            cues, word_indices = _extract_cues(words)
            labels = np.repeat(
                batch["label"][row_slice].to_numpy(), np.diff(words.offsets)
            )[word_indices]
            cue_indices, unique_cues = pd.factorize(cues)
            counts = np.bincount(
                2 * cue_indices + labels, minlength=2 * len(unique_cues)
            )
            n_clean, n_toxic = counts.reshape(-1, 2).T
            yield pa.record_batch(
                {"cue": unique_cues, "n_toxic": n_toxic, "n_clean": n_clean}
            )


def _find_cue_occurrences(
    batch: pa.RecordBatch, alphabet: Alphabet, cues: pd.Index, n_clean: np.ndarray
) -> tasks.Columns:
    words = alphabet.words(batch["text"])
    extracted_cues, word_indices = _extract_cues(words)
    cue_indices = cues.get_indexer(extracted_cues)
    cue_indices, word_indices = (
        cue_indices[cue_indices >= 0],
        word_indices[cue_indices >= 0],
    )
    row_indices = np.searchsorted(words.offsets, word_indices, "right") - 1
    prev_hashes = words.hashes[np.maximum(word_indices - 1, words.offsets[row_indices])]
    next_hashes = words.hashes[
        np.minimum(word_indices + 1, words.offsets[row_indices + 1] - 1)
    ]
    return {
        "draw": batch["draw"].take(row_indices),
        "cue": cues.to_numpy()[cue_indices],
        "surroundings": (
            arrays.mix64(arrays.mix64(prev_hashes) + words.hashes[word_indices])
            + next_hashes
        ).view("i8"),
        "n_clean": n_clean[cue_indices],
    }


def _tag_cue_spans(
    texts: pa.Array, alphabet: Alphabet, cues: pd.Index
) -> tasks.Columns:
    words = alphabet.words(texts)
    extracted_cues, word_indices = _extract_cues(words)
    has_cue = np.zeros(len(words.hashes), bool)
    has_cue[word_indices[cues.get_indexer(extracted_cues) >= 0]] = True
    return {"spans": mask_to_spans(words, has_cue)}
