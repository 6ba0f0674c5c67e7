"""Turns raw documents into a clean, tokenised training corpus, in five stages.

Each stage is a function of (session, documents, tables folder) whose result is
written as Parquet and read again before the next stage, so a lost executor
costs one stage at most. All stages but the last keep the columns of the
documents; the last adds token ids and replaces each text by what its ids
decode to, which is what a model trained on the corpus will see.

Run it with ``run(spark, "s3://bucket/tables")``; the folder holds
``documents``, ``labels`` (which documents are toxic) and ``benchmark``, and
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm import decontamination, language, near_duplicates, pieces, toxicity
from peerval.llm.text import shared_folder


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id, text and language in one, so that no operator's own columns clash with them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "lang")]
    return docs.select("doc_id", "text", "lang", F.struct(*others).alias("_others")) if others else docs


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows that an operator kept of ``_aside(docs)``, with the columns of ``docs``."""
    return found.select(*(c if c in ("doc_id", "text", "lang") else F.col("_others").getField(c).alias(c) for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents less likely toxic than not, judged by a model learned from the labelled ones among them; all, if they teach nothing."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    if not len(model.features):
        return docs
    return _restored(toxicity.score(_aside(docs), model).where("toxicity < 0.5"), docs)


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in some language: null texts and texts without a letter go, also where no document has a language label."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_aside(docs), model)
    return _restored(found.where(F.col("lang_pred") != language.UNDETERMINED), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that of lowest id, of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.deduplicated(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark text."""
    return _restored(decontamination.without_passages(_aside(docs), spark.read.parquet(f"{tables}/benchmark.parquet")), docs)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their token ids, and the text that the ids decode to."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.encode(docs, model, decoded="text")


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table; each stage's result stays in a new shared folder."""
    tables = tables.rstrip("/")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
