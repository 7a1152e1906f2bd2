"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, as a written table, and returns the
documents that it keeps; the last returns packed sequences. Classifiers learn from
the labelled documents of the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelkit import store
from parcelkit.llm import decontamination, language, near_duplicates, packing, quality, queries
from parcelkit.llm.tokens import share_tokenizer
from parcelkit.sources.tables import read_table

COLUMNS = queries.DOCUMENT


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(queries.documents(spark, data_dir), queries.labels(spark, data_dir))
    return quality.score_quality(docs, model).filter("predicted = 1").select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those no more like any known language than chance.

    If no document tells its language, all stay.
    """
    model = language.fit_languages(docs)
    return language.identify_language(docs, model).filter("fit > 0").select(*COLUMNS) if model.languages else docs


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(*COLUMNS)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark", ("item_id", "text"))).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of up to 4096 token ids, a row per sequence."""
    return packing.sequences(packing.pack_documents(docs, share_tokenizer(spark, queries.WORD_TOKENIZER), queries.WORD_END))


STAGES = [
    ("quality classifier", good_quality),
    ("language identification", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store.materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
