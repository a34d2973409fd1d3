"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the output of the previous stage, and the data directory containing the `labels` and
`benchmark` tables. Every stage except the last returns the `documents` schema and drops any extra columns. Empty
input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.llm.decontamination import drop_contaminated
from tenderloom.llm.line_dedup import dedup_lines
from tenderloom.llm.piece_encoding import encode
from tenderloom.llm.quality import fit_on_labels, judge_quality
from tenderloom.llm.simhash import drop_near_duplicates
from tenderloom.llm.tables import DOCUMENT_COLUMNS, read_table, read_repartitioned_table
from tenderloom.session import build_session
from tenderloom.storage.scratch import stage, temporary_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules (e.g. null or empty text) or do not resemble those labelled good.

    If no document in `docs` is labelled good, only the base rules apply.
    """
    log_ratios = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return judge_quality(docs, log_ratios).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it.

    No rows are dropped, and documents with no lines removed are returned unchanged.
    """
    has_dropped_lines = F.col("n_dropped") > 0
    updated_columns = {
        "text": F.when(has_dropped_lines, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(has_dropped_lines, F.length("kept_text")).otherwise(
            F.col("n_chars")
        ),
    }
    return dedup_lines(docs).withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids. Null or empty text produces no tokens."""
    return encode(docs).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "lossless"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_repartitioned_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn the documents of a data folder into token ids for training."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    with build_session() as spark, temporary_scratch(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
