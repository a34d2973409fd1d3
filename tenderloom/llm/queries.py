"""Queries that run each corpus operator with its default parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.llm import warc
from tenderloom.llm.decontamination import find_contamination
from tenderloom.llm.language import identify_languages, train_languages
from tenderloom.llm.line_dedup import dedup_lines
from tenderloom.llm.piece_encoding import encode
from tenderloom.llm.quality import STATISTICS, fit_on_labels, judge_quality
from tenderloom.llm.simhash import find_near_duplicate_groups
from tenderloom.llm.tables import read_table, read_repartitioned_table
from tenderloom.llm.token_counts import count_tokens
from tenderloom.llm.toxicity import score_toxicity, train_toxicity
from tenderloom.llm.url_filter import ALLOW, BLOCK, compute_host_trust, judge_urls
from tenderloom.storage.scratch import new_scratch_path

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    return count_tokens(read_repartitioned_table(spark, data_dir)).select(
        "doc_id", "n_pre_tokens", "n_tokens"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% `held_out` split are reserved for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)
    scored_df = score_toxicity(read_repartitioned_table(spark, data_dir), model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and filter result. Positive labels define the trusted set."""
    docs = read_repartitioned_table(spark, data_dir)
    log_ratios = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs, log_ratios).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "log_ratio"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_repartitioned_table(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and span count. The 20% `held_out` split is excluded from training."""
    docs = read_repartitioned_table(spark, data_dir)
    predictions_df = identify_languages(
        docs, train_languages(docs.filter(~_is_held_out()))
    )
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_repartitioned_table(spark, data_dir, "pages")),
        archive_dir,
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in an earlier document and return line counts and a digest of each remaining text."""
    deduplicated_df = dedup_lines(read_repartitioned_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicate_groups(read_repartitioned_table(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with BPE-dropout, and whether they decode back to its text."""
    return encode(read_repartitioned_table(spark, data_dir)).select(
        "doc_id", "token_ids", "n_tokens", "lossless"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to its host's trust scores."""
    pages = read_table(spark, data_dir, "pages")
    verdicts_df = judge_urls(pages, URL_RULES, compute_host_trust(pages, URL_RULES))
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
