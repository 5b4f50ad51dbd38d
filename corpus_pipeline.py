"""Prepare a corpus for training a language model, stage by stage.

Each stage takes the session, the documents that the stage before kept and the data folder. All but
the last return the documents' own columns. ``run`` writes each stage's result to the shared
folder and reads it back for the next, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migrakit.llm.bpe import encode_text
from migrakit.llm.common import read_documents, tokenizer_file
from migrakit.llm.language import UNDETERMINED, language, train_language_model
from migrakit.llm.mixing import repeat_by_source
from migrakit.llm.quality import quality, train_quality_model
from migrakit.llm.simhash import drop_near_copies
from migrakit.session import scratch_dir

LEAST_LANGUAGE_SCORE = 0.4
LEAST_QUALITY = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language stays in doubt.

    If no document has a language to learn from, all with letters stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language("text", model)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk."""
    return docs.where(quality("text", train_quality_model(docs)) >= LEAST_QUALITY)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=4, distance=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix."""
    return repeat_by_source(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    ids = encode_text("text", tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs, folder = read_documents(spark, sf_dir), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
