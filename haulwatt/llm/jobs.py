"""Jobs that apply each corpus operator to a whole table. Texts and ids are reported as digests for comparing runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatt.llm import (
    capture_index,
    decontamination,
    language_id,
    licenses,
    line_dedup,
    lm_scoring,
    packing,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    token_alignment,
    warc,
    whitening,
)
from haulwatt.llm.frames import materialize_to_parquet
from haulwatt.llm.tables import read_table
from haulwatt.llm.tasks import text_as_bytes
from haulwatt.sources.workspace import resolve_output_folder


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the coverage and span of every notice."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    license_names = F.array_join(
        F.sort_array(F.array_distinct("license_matches.license")), ","
    )
    return scanned_df.select(
        "doc_id",
        F.size("license_matches").cast("long").alias("n_matches"),
        F.nullif(license_names, F.lit("")).alias("licenses"),
        F.array_max("license_matches.coverage").alias("coverage"),
        F.to_json("license_matches").alias("matches"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group, linked within 2 bits."""
    groups_df = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in 13-word benchmark passages, and summarize the matched items."""
    docs_df = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        docs_df, benchmark_df, window_words=13, min_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write the documents to 16 shuffled shards with equal row counts, and return each document's shard and slot.

    ``grown_shard`` is null because shards are balanced by row count, so adding a shard may move any row.
    """
    sharded_df = sharding.write_shards(
        read_table(spark, data_dir, "documents"), out_dir, shards=16, seed=seed
    )
    return sharded_df.select(
        "doc_id",
        (F.octet_length(text_as_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_as_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also occur in a document with a lower id, and return line counts and a digest of the rest."""
    deduped_df = line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents"), min_chars=10
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_as_bytes(), 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under word unigram and attention models, holding out one seventh."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), in_fold(7, 2), tokenizer_path
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, index the archived records, and return each page's index entry."""
    folder = resolve_output_folder(spark, out_dir)
    warc_files = warc.write_archives(
        read_table(spark, data_dir, "pages"), folder.path, min_revisit_bytes=0
    )
    index_df = capture_index.build_index(
        warc.read_archives(warc_files), (folder / "index").path
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return capture_index.with_capture_positions(index_df).select(
        *record_cols, "url_key", "position", "capture_number"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability, and whether it passes the quality filter."""
    scored_df = quality.score_quality(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    rejection_reasons = F.array_join("objections", ",").alias("objections")
    return scored_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        rejection_reasons,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the table's own labels, holding out one fifth."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    predicted_df = language_id.identify_languages(
        docs_df, language_id.fit_language_model(docs_df.filter(~is_held_out))
    )
    return predicted_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack tokenized documents into sequences of 1,024 token ids and return the position of each document chunk."""
    chunks_df = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path,
        capacity=1024,
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, and return digests of the ids and decoded text."""
    encoded_df = sentence_pieces.encode_texts(
        read_table(spark, data_dir, "documents"), model_path
    )
    return sentence_pieces.decode_ids(encoded_df, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(text_as_bytes(), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and project them onto the top principal components at unit variance."""
    vectors_df = whitening.quantize(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"),
        scale=256,
    )
    model = whitening.fit_whitening(vectors_df, components)
    whitened_df = whitening.whiten(
        vectors_df.withColumn("deviation", whitening.deviation(model.moments)), model
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.moments.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(model)).alias("identity_error"),
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    aligned_df = token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path, model_path
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2(text_as_bytes("groups"), 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links"
    links_df = materialize_to_parquet(
        aligned_df.select("doc_id", *count_cols, digest, "links")
    )
    scored_df = token_alignment.score_links(
        links_df, token_alignment.count_links(links_df)
    )
    return scored_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )
