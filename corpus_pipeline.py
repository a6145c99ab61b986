"""Turn raw documents into a training corpus, stage by stage.

    python -c "import corpus_pipeline; corpus_pipeline.run(spark, tables_dir)"

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept; its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import bpe, language, lines, mixing, simhash
from platewise.llm.common import read_table
from platewise.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Fill in missing languages, and drop documents in none (no text, or not a single letter).

    Without any labelled document there is nothing to learn from, and the languages stay null.
    """
    model = language.learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return lines.remove_repeated_lines(docs).withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Even out the sources: every document stays, those of small sources may come twice."""
    return mixing.mix_sources(docs, most_repeats=2.0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the BPE tokens of each text."""
    return bpe.encode_documents(docs, bpe.load_vocabulary())


STAGES = [
    ("identify language", identify_language),
    ("remove repeated passages", remove_repeated_passages),
    ("drop near-duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded corpus."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
