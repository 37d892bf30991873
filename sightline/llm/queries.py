"""The corpus operators applied to whole tables, each as a function of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import quality_classifier, toxicity
from sightline.llm.chat import rotate_speakers
from sightline.llm.collocations import find_collocations
from sightline.llm.decontamination import find_passages
from sightline.llm.frames import held_out
from sightline.llm.hard_negatives import mine_hard_negatives
from sightline.llm.html_text import extract_text
from sightline.llm.line_dedup import remove_repeated_lines
from sightline.llm.mixing import mix
from sightline.llm.near_duplicates import near_duplicate_groups
from sightline.llm.quality_rules import MEASURES, POLICIES, mask, passes, quality_ledger
from sightline.llm.repeated_passages import remove_repeats
from sightline.llm.token_counts import count_section_tokens
from sightline.session import read_table


def run_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.col("failed").bitwiseAND(F.lit(mask(POLICIES["base"])).cast("long")) != 0
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("doc_id", *first, base.alias("base_failed"), (~base & passes()).alias("kept"),
                         "failed", *[m for m in MEASURES if m not in first])


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def run_chat_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once from each speaker's side."""
    return rotate_speakers(read_table(spark, data_dir, "conversations"))


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items (as a digest of their ids)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "container")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by runs of two words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"), shingle=2).select("doc_id", "n_shingles", "component_id", "kept")


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of every document and whether it is drawn."""
    return mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")).drop("text")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def run_section_tokens(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return count_section_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return find_collocations(read_table(spark, data_dir, "documents").select("lang", "text"))


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with scores in whole numbers.

    A seventh of all rows get the next label first, which stands for labelling errors that mining has to live with.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, data_dir, "embeddings").where("label is not null and embedding is not null").where(finite)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), label.cast("long").alias("label"), whole.alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)
