"""Predefined jobs that each apply one operator to a whole table in a data directory.

Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from tabwright.llm.chat import format_chats
from tabwright.llm.decontamination import Decontamination
from tabwright.llm.hamming_search import find_nearest_neighbors, sign_codes
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.language_id import LanguageId
from tabwright.llm.lm_scoring import RecurrentLm
from tabwright.llm.packing import pack
from tabwright.llm.token_counts import with_token_counts
from tabwright.llm.token_pieces import token_pieces
from tabwright.llm.toxicity import Toxicity
from tabwright.llm.url_filter import extract_declared_links, classify_urls
from tabwright.sources.tables import create_local_table, read_table, spread

CONTEXT_TOKENS = 2048
TOXIC_SCORE = 0.7
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th embedding by Hamming distance on sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_codes("embedding").alias("code"))
    return find_nearest_neighbors(codes.where("vec_id % 20 = 0"), codes, k=10)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark items, and report the matches and their positions."""
    documents = read_table(spark, data_dir, "documents")
    return Decontamination().verdicts(
        documents, read_table(spark, data_dir, "benchmark")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the URL rules and the aliases that pages declare."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_table(
        spark, URL_RULES, "host string, path string, action string"
    )
    return classify_urls(pages, rules, extract_declared_links(pages))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = LanguageId().fit(documents.where("NOT held_out"))
    predictions = model.transform(spread(documents, "doc_id"))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, holding out a fifth of them from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _fold_id(5) == 1
    model = RecurrentLm().fit(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context length."""
    documents = spread(_read_documents(spark, data_dir), "doc_id")
    return with_token_counts(documents, _tokenizer_path("word_bpe_49k.json")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on four-word shingles, and count their links."""
    join = JaccardJoin(shingle_words=4, threshold=0.85)
    return join.groups(read_table(spark, data_dir, "documents"), count_links=True)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _fold_id(3) == 1
    )
    labels = read_table(spark, data_dir, "labels")
    model = Toxicity().fit_labels(documents.where("NOT held_out"), labels)
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = model.transform(spread(documents, "doc_id"))
    return scored.select("doc_id", "held_out", "score", predicted, "toxic_spans")


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, dropping duplicates and earlier snapshots of other conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences, with a checksum of each chunk's token ids."""
    chunks = training_pieces(read_table(spark, data_dir, "documents"))
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize the documents and split the token ids into chunks that fit the context length."""
    return token_pieces(
        documents, _tokenizer_path("byte_bpe_50k.json"), CONTEXT_TOKENS, end_id=0
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *more)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
