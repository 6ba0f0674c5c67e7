"""Corpus jobs over the tables of a folder: each applies one operator to a whole table and reports it row by row.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on the driver; tasks get their content.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm import alignment, decontamination, language, near_duplicates, pages, phrases, pieces, repeats, token_counts, token_files, toxicity
from peerval.llm.text import shared_folder, work_table


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _held_out(key: str, parts: int, part: int):
    """Whether a row is kept from learning: by a checksum of its id, so the same rows at every run."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)) == part


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded with a SentencePiece model and decoded again: sizes, and digests of ids and decoded text."""
    model = _vocabulary("piece_bpe_32k.model")
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = pieces.encode(docs, model, decoded="decoded")
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat ten or more words of a benchmark text in a row, how many of their words, and of which texts."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, tables, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "longest_match", "longest_item", "longest_at",
    )


def token_counts_per_document(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of all documents, and which exceed a context of 2,048 tokens."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    found = token_counts.with_token_counts(docs, _vocabulary("word_bpe_49k.json"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents with the offending spans; a fifth of the labelled ones is kept from learning."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", _held_out("doc_id", 5, 0).alias("held_out"))
    labelled = docs.where(~F.col("held_out")).join(_table(spark, tables, "labels").select("doc_id", "toxic"), "doc_id")
    found = toxicity.score(docs, toxicity.fit(labelled))
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to token files and read back: each one's place among all ids, its size and checksum."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    folder = token_files.write(docs, _vocabulary("byte_bpe_50k.json"), shared_folder(spark), end_id=2)
    return token_files.read(spark, folder)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of each document; the one with the lowest id of each group is kept."""
    found = near_duplicates.groups(_table(spark, tables, "documents").select("doc_id", "text"), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of all documents; a third of the labelled ones is kept from learning."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang", _held_out("doc_id", 3, 1).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    found = pages.main_texts(_table(spark, tables, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all documents when every 100-byte string that occurs earlier in the corpus goes."""
    found = repeats.without_repeats(_table(spark, tables, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), "removed",
    )


def strongest_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words of each language."""
    return phrases.collocations(_table(spark, tables, "documents"))


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, and how common its token pairs are in the corpus."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = alignment.align(docs, _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = alignment.with_pair_counts(work_table(found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
