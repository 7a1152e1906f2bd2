"""The operators of this package as jobs over a data folder.

Each takes ``(spark, data_dir)``, reads ``documents`` (and ``labels``) there, and
returns a row per document or piece. Models are fitted on one part of the
documents; ``held_out`` marks the part they have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit import store
from parcelkit.llm import (alignment, decontamination, language, language_model, manifest, near_duplicates, packing, quality, quality_rules, sharding,
                           token_counts, token_table, toxicity)
from parcelkit.llm.tokens import share_tokenizer
from parcelkit.sources.tables import read_table

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
LABEL = ("doc_id", "quality", "toxic")
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 0
WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 1
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the crc32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", DOCUMENT)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels", LABEL)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs, held_out = documents(spark, data_dir), _held_out(3, 1)
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels(spark, data_dir).filter(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document, or piece of a long one, in training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), share_tokenizer(spark, WORD_TOKENIZER), WORD_END, with_ids=False)


def written_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a Parquet token table and summarise what it holds for each document."""
    path = store.new_folder(spark, "token-table")
    token_table.write_token_table(documents(spark, data_dir), share_tokenizer(spark, BYTE_TOKENIZER), BYTE_END, path)
    crc32 = F.arrow_udf(token_table.ids_crc32, "bigint")
    return token_table.read_token_table(spark, path).select("doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document, as the whole document is encoded."""
    counted = token_counts.count_section_tokens(documents(spark, data_dir).select("doc_id", "text"), share_tokenizer(spark, BYTE_TOKENIZER))
    return counted.select("doc_id", F.posexplode("section_tokens").alias("line", "n_tokens"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs, held_out = documents(spark, data_dir), _held_out(4, 2)
    model = language.fit_languages(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs, held_out = documents(spark, data_dir), _held_out(5, 0)
    model = quality.fit_quality(docs, labels(spark, data_dir).filter(~held_out))
    return quality.score_quality(docs.select("doc_id", "text", "n_chars", held_out.alias("held_out")), model).drop("text", "n_chars")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted facts of each document and whether the quality rules keep it."""
    docs = documents(spark, data_dir)
    model = quality_rules.fit_rules(docs, labels(spark, data_dir))
    return quality_rules.apply_rules(docs.select("doc_id", "text"), model).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    found = decontamination.find_benchmark_passages(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "benchmark", ("item_id", "text")))
    return found.select("doc_id", F.inline("passages"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a language model of the corpus."""
    scored = language_model.score_texts(documents(spark, data_dir).select("doc_id", "text", (~_held_out(5, 1)).alias("learned")), "learned")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards of nearly equal bytes and say where each is."""
    docs, path = documents(spark, data_dir), store.new_folder(spark, "shards")
    sharding.write_shards(docs, path)
    text = F.coalesce("document.text", F.lit(""))
    return sharding.read_shards(spark, path, docs.schema).select("document.doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document's place in the manifest, where half of the texts have lost their line feeds since."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    proved = manifest.prove_documents(documents(spark, data_dir), F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, judged by the whole corpus."""
    found = alignment.align_tokenizers(documents(spark, data_dir), alignment.share_file(spark, BYTE_TOKENIZER), alignment.share_file(spark, PIECE_TOKENIZER))
    return found.documents.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
