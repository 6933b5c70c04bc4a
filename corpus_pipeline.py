"""The corpus pipeline: from raw documents to token-id files, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps, with the same
columns; the last returns the index of the token files. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playpulse.llm.decontamination import drop_leaks
from playpulse.llm.language_id import fit_dictionaries, predict_language
from playpulse.llm.near_duplicates import drop_near_duplicates
from playpulse.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from playpulse.llm.source_mix import SourceMix
from playpulse.llm.tables import WorkTables
from playpulse.llm.token_files import read_token_files, write_token_files
from playpulse.sources.tables import read_table, work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    return docs.where(~predict_language(fit_dictionaries(docs), "text")["rejected"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(spark, docs, shingle_words=4, max_bits=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return SourceMix(spark, docs, SOURCE_WEIGHTS).apply(docs)


def write_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the written token files: place, length and checksum of each document."""
    path = work_dir(spark, "token-files")
    write_token_files(spark, docs, path, tokenizer_path())
    return read_token_files(spark, path)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_by_source),
    ("token ids", write_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the documents of ``sf_dir``; each stage's result is written and read again."""
    work, docs = WorkTables(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
