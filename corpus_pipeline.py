"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve their input columns. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt import cli
from haulwatt.llm import decontamination, language_id, line_dedup, packing, simhash
from haulwatt.llm.frames import materialize_to_parquet
from haulwatt.llm.tables import read_table
from haulwatt.sources.workspace import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that it cannot classify.

    Null texts and texts without letters are dropped, as are all rows if no document is labeled. Rows without a label
    or id are classified normally, and duplicate rows get the same result. Ties resolve to the first label.
    """
    return language_id.filter_by_language(
        docs, language_id.fit_language_model(docs), min_score=0.5
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that has it, and update ``n_chars``.

    A document that retains less than 20% of its text is dropped as a duplicate, because the next stage could not
    detect it from the remaining text. Rows with the same id count as one document, so duplicate rows are all kept.
    Null ids sort last. Null and empty texts are unchanged.
    """
    cleaned = line_dedup.drop_repeated_lines(docs, min_chars=10, min_kept_share=0.2)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash fingerprints linked within Hamming distance 2.

    Null ids sort last, ties are broken by text hash, and duplicate rows are reduced to one. Null and empty texts
    form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Rows are evaluated independently. Null and empty texts are kept, as are all rows if the benchmark is empty.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, window_words=13, min_percent=5
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with token ids and a checksum, into 1,024-token sequences.

    All rows are packed, including duplicates. A null or empty text yields only the end token; long texts are chunked.
    """
    return packing.pack_documents(docs, capacity=1024, end_id=0).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to ``out_dir/NAME`` and read back for the next."""
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), output_folder / name)
    return docs


if __name__ == "__main__":
    cli.main(offered={"run": run})
