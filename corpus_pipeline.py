"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory. All
stages but the last filter the documents and preserve their schema. See the operators in
:mod:`tabwright.llm` for how each stage handles null, empty and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from tabwright.llm.decontamination import Decontamination
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.jobs import CONTEXT_TOKENS, TOXIC_SCORE, training_pieces
from tabwright.llm.language_id import LETTER, LanguageId
from tabwright.llm.packing import pack
from tabwright.llm.toxicity import Toxicity
from tabwright.session import build_session
from tabwright.sources.tables import read_table, spread
from tabwright.sources.workspace import Outputs, join_path, glob_paths

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted on the labelled subset of ``docs``."""
    model = Toxicity().fit_labels(docs, read_table(spark, sf_dir, "labels"))
    return (
        model.transform(_nest_input_rows(docs))
        .where(col("score") < TOXIC_SCORE)
        .select("document.*")
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have a low language identification score.

    The model is fitted on the documents' own ``lang`` column. If no document has a language label,
    only documents without letters are dropped.
    """
    model = LanguageId().fit(docs)
    if not model.languages:
        return docs.where(col("text").rlike(LETTER))
    scored_df = model.transform(_nest_input_rows(docs))
    return scored_df.where(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited."""
    return Decontamination().remove(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and packed position."""
    return pack(training_pieces(docs), CONTEXT_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the stages in order, writing each stage's output for the next stage to read.

    ``resume_from`` is the output directory of an interrupted run on the same tables. The pipeline
    resumes after the last stage completed there and does not modify that directory.
    """
    outputs = Outputs(spark, "corpus", output_dir)
    n_completed = _count_completed_stages(spark, resume_from) if resume_from else 0
    if n_completed:
        docs = spark.read.parquet(join_path(resume_from, STAGES[n_completed - 1][0]))
    else:
        docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[n_completed:]:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs


def _count_completed_stages(spark: SparkSession, folder: str) -> int:
    """Count the stages up to and including the last with a ``_SUCCESS`` marker in ``folder``."""
    completed_stages = (
        stage_number
        for stage_number, (name, _) in enumerate(STAGES, 1)
        if glob_paths(spark, join_path(folder, name, "_SUCCESS"))
    )
    return max(completed_stages, default=0)


def _nest_input_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct next to ``text`` so model outputs cannot overwrite its columns."""
    return spread(docs, "doc_id").select(struct("*").alias("document"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    parser.add_argument("--resume-from", help="the output folder of an interrupted run")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir, options.resume_from)
