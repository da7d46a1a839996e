"""Tests for saving and loading fitted text models, using synthetic texts."""

import random

import pytest
from pyspark.errors import AnalysisException

from tabwright.llm.language_id import LanguageId, LanguageIdModel
from tabwright.llm.lm_scoring import LanguageModel, RecurrentLm
from tabwright.llm.storage import write_parameters
from tabwright.llm.toxicity import Toxicity, ToxicityModel
from tabwright.sources.tables import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_words


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [(-1, None, None, None)]
    for doc_id in range(60):
        lang = rng.choice(["aeik", "aeot"])
        toxic = int(doc_id % 5 == 0)
        rows.append(
            (
                doc_id,
                " ".join(generate_words(rng, 20, lang) + ["vompf"] * toxic),
                lang,
                toxic,
            )
        )
    return create_local_table(
        spark, rows, "doc_id long, text string, lang string, toxic int"
    )


@pytest.mark.parametrize("is_trained", [True, False])
@pytest.mark.parametrize(
    "estimator, apply",
    [
        (Toxicity(), ToxicityModel.transform),
        (LanguageId(), LanguageIdModel.transform),
        (RecurrentLm(updates_per_shard=8), LanguageModel.score),
    ],
)
def test_save_load_round_trip_preserves_predictions(
    spark, docs, tmp_path, estimator, apply, is_trained
):
    model = estimator.fit(docs.where(str(is_trained)))
    model.save(spark, str(tmp_path))
    loaded = type(model).load(spark, str(tmp_path))
    assert collect_sorted_rows(apply(loaded, docs)) == collect_sorted_rows(
        apply(model, docs)
    )


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    write_parameters(spark, str(tmp_path), ToxicityModel, curve=[0.0])
    with pytest.raises(AnalysisException, match="already exists"):
        write_parameters(spark, str(tmp_path), ToxicityModel, curve=[1.0])
    with pytest.raises(ValueError, match="does not hold a LanguageIdModel"):
        LanguageIdModel.load(spark, str(tmp_path))
