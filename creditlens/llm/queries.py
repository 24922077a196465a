"""Jobs over the corpus tables ``documents``, ``benchmark``, ``labels`` and ``conversations``.

Each takes (spark, root), where root is a folder with the tables as Parquet, and applies
one operator to all rows. Vocabulary files lie in the folder that the environment
variable TOKENIZER_DIR names on every node.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import (bpe, chat_windows, decontamination, filter_audit, importance_resampling, jaccard_join,
                            language_id, license_scan, line_dedup, multiset_hash, quality_rules, token_counts, toxicity)
from creditlens.session import ship_package, work_dir


#: Labels, chosen by a hash of the id, from which toxic documents are learnt.
LABELLED_ROWS = 4000


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from encoding whole documents."""
    return token_counts.section_tokens(documents(spark, root), vocabulary("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them, by a checksum of the id, is held out from learning."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"),
                                 language_id.learn(docs.filter(~held_out)))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of documents with similar texts."""
    return jaccard_join.similar_groups(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.apply_quality_rules(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return decontamination.find_contaminated(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of every conversation hold, read back from them."""
    ship_package(conversations.sparkSession)
    windows = chat_windows.format_conversations(conversations, vocabulary("byte_bpe_50k.tiktoken"))
    return chat_windows.conversation_digests(windows)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    docs = documents(spark, root).select("doc_id", "text")
    coded = bpe.encode(docs, vocabulary("byte_bpe_50k.json"), decoded="decoded")
    return coded.select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more documents share, as digests."""
    docs = documents(spark, root).select("doc_id", "text")
    index = line_dedup.LineIndex(spark, work_dir(spark, "line-index"))
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped",
                                    F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Documents whose probability to be toxic reaches ``threshold``, with their probabilities.

    The chain's first category is junk text, the second toxic text, as people labelled them. A text without
    any sign of a category gets its base rate at most, far below the threshold.
    """
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    # a bounded sample of labels, so that only their texts are gathered
    sample = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "junk", "toxic").limit(LABELLED_ROWS)
    models = toxicity.learn(docs.join(F.broadcast(sample), "doc_id"), ["junk", "toxic"])
    found = toxicity.score(docs, models, ["p_junk", "p_toxic"])
    return found.filter(F.col("p_toxic") >= threshold).select("doc_id", "p_toxic", "p_junk")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_scan.scan_licenses(documents(spark, root))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each source at every step of every order."""
    return filter_audit.audit_filters(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def edited_fingerprints(edits: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    ``edits`` has ``doc_id``, ``text``, ``edited`` (the text after an edit) and ``other`` (another document's text).
    """
    ship_package(edits.sparkSession)
    texts = {"text": "own_print", "edited": "edited_print", "other": "other_print"}
    prints = multiset_hash.add_fingerprints(edits, texts).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), *texts.values())
    alike = multiset_hash.add_likeness(prints, {"near_edited": ("own_print", "edited_print"),
                                                "near_next": ("own_print", "other_print")})
    return alike.select("doc_id", "n_chars", "edited_sha256", F.lower(F.hex("own_print")).alias("fingerprint"),
                        F.lower(F.hex("edited_print")).alias("edited_fingerprint"), "near_edited", "near_next")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are more like those of the benchmark."""
    return importance_resampling.resample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
