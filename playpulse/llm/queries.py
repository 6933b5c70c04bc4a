"""The operators applied to the tables of one folder; each query is ``fn(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.chat_format import fold_events, read_conversations, render_conversations
from playpulse.llm.context_tree import score_texts
from playpulse.llm.decontamination import find_leaks
from playpulse.llm.fill_in_middle import fill_in_middle, restore_text
from playpulse.llm.language_id import fit_dictionaries, predict_language
from playpulse.llm.near_duplicates import near_duplicate_groups
from playpulse.llm.personal_data import replace_personal_data
from playpulse.llm.secret_scan import secrets
from playpulse.llm.source_mix import SourceMix
from playpulse.llm.tables import WorkTables
from playpulse.llm.text_quality import judge_quality
from playpulse.llm.token_files import read_token_files, write_token_files
from playpulse.llm.url_filter import judge_urls
from playpulse.llm.whitening import whiten
from playpulse.sources.tables import read_table, work_dir

#: The weights of the sources of a mix, in the order of their names, repeating.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

#: Host and path of the sites to leave out, with the exceptions to keep.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column, folds: int = 3) -> Column:
    """One in ``folds`` documents, by their id, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of those that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    own = held_out(F.col("doc_id"))
    learnt = fit_dictionaries(docs.where(~own))
    return docs.select("doc_id", own.alias("held_out"), predict_language(learnt, "text").alias("p")).select("doc_id", "held_out", "p.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_leaks(spark, read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def pseudonymous_documents(spark: SparkSession, base_dir: str, key: str = "change me") -> DataFrame:
    """Every document with its personal data replaced; pass a secret ``key`` for texts that leave the house."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return replace_personal_data(spark, docs, key)


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """What ``render_conversations`` wrote, read back and summed up in checksums."""
    read = read_conversations(rendered)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Checksums of all conversations after formatting.

    ``conversations`` is a log of events or, without the column ``event``, a table of final
    messages; each of its rows is then an event of its own message, repeated rows too.
    """
    events = conversations
    if "event" not in events.columns:
        events = events.withColumns({"seq": F.monotonically_increasing_id(), "event": F.lit("message")})
        events = events.withColumn("turn", F.struct("turn", "seq"))
    messages = fold_events(events)
    if events is not conversations:
        messages = messages.withColumn("turn", F.col("turn.turn"))
    return digest_conversations(render_conversations(messages))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document as token ids and read the files back."""
    path = work_dir(spark, "token-files")
    write_token_files(spark, read_table(spark, base_dir, "documents"), path, tokenizer_path(), cached_words=400_000)
    return read_token_files(spark, path)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    groups = near_duplicate_groups(spark, read_table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The places of secrets in every document."""
    docs = read_table(spark, base_dir, "documents")
    # Written once: the counts and texts below all read the spans.
    spans = WorkTables(spark, "secrets").save(docs.select("doc_id", secrets("text").alias("found")), "spans")
    base = F.filter("found", lambda s: s["kind"] != "random")

    def joined(found: Column | str) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return spans.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined("found").alias("spans"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    report = SourceMix(spark, read_table(spark, base_dir, "documents"), SOURCE_WEIGHTS).report()
    return report.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark, read_table(spark, base_dir, "pages"), rules).drop("url")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each document's words, signs and repeats, and whether it is worth keeping."""
    return judge_quality(spark, read_table(spark, base_dir, "documents"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable a language model finds every document; a fifth of them is held out from training."""
    docs, own = read_table(spark, base_dir, "documents"), held_out(F.col("doc_id"), folds=5)
    return score_texts(spark, docs, ~own).withColumn("held_out", own)


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document with its middle moved to the end, and of the text restored from that."""
    docs = read_table(spark, base_dir, "documents")
    moved = docs.select("doc_id", fill_in_middle("text", "doc_id").alias("m")).select("doc_id", "m.*")
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restore_text("output", "form"), 256).alias("restored_sha256")]
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first sixteen whitened coordinates of every embedding."""
    return whiten(spark, read_table(spark, base_dir, "embeddings"))
