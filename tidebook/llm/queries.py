"""Table-level queries that run each corpus operator with its production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
    text_or_empty,
)
from tidebook.llm.html_text import extract_main_text
from tidebook.llm.jaccard import near_duplicate_groups
from tidebook.llm.license_templates import BASE_PHRASES
from tidebook.llm.licenses import WORD_PATTERN, license_spans
from tidebook.llm.line_dedup import (
    count_dropped_lines,
    build_keep_bitmaps,
    apply_keep_bitmap,
)
from tidebook.llm.neighbours import build_index
from tidebook.llm.packing import pack_sequences
from tidebook.llm.piece_model import PieceModel
from tidebook.llm.pieces import decode_pieces, encode_pieces
from tidebook.llm.quality import score_quality
from tidebook.llm.secret_examples import generate_synthetic_findings
from tidebook.llm.secret_scan import scan_secrets, train_secret_filter
from tidebook.llm.token_counts import count_tokens

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
NEIGHBOURS = 10


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names or quotes, with its base phrase positions.

    ``score`` is the document's highest span score, or 0 if it has no matching spans.
    """
    docs = read_table(spark, data_dir, "documents")
    is_base = F.col("template").isin([phrase.name for phrase in BASE_PHRASES])
    base_start = F.when(is_base, F.col("start_word").cast("long"))
    license_stats = (
        license_spans(docs)
        .groupBy(F.struct(*DOCUMENT_KEY).alias("document"))
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct(F.when(is_base, F.col("label"))).alias("base_labels"),
            _concat_distinct(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = select_keyed_texts(docs).select(
        F.struct(*DOCUMENT_KEY).alias("document"),
        "doc_id",
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        word_counts.join(license_stats, "document", "left")
        .drop("document")
        .fillna(defaults)
    )


def _concat_distinct(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, get_tokenizer_path(BYTE_BPE)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = text_or_empty()
    keep_runs = F.col("bitmap.keep_runs")
    return join_document_results(docs, build_keep_bitmaps(docs), "bitmap").select(
        "doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        count_dropped_lines(keep_runs).cast("long").alias("n_dropped"),
        F.sha2(apply_keep_bitmap(text, keep_runs), 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, quality probability and filter decision."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100.

    ``recall`` is measured against brute-force search on the calibration queries.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 100 = 0")
    index = build_index(vectors)
    n_probes, recall = index.calibrate(queries, NEIGHBOURS)
    return index.search(queries, NEIGHBOURS, n_probes).withColumn(
        "recall", F.lit(recall)
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long document, to a training sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by token count, using the text hash as cluster key to separate duplicates."""
    items = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("cluster"))
    return pack_sequences(
        count_tokens(items, get_tokenizer_path(BYTE_BPE)), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to piece ids with BPE dropout and flag lossless round trips."""
    model = PieceModel(get_tokenizer_path(PIECE_BPE))
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        (F.col("decoded") == text_or_empty()).alias("lossless"),
        "pieces",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secret spans and a hash of its redacted text."""
    forest = train_secret_filter(generate_synthetic_findings(spark))
    return scan_secrets(read_table(spark, data_dir, "documents"), forest).select(
        "doc_id",
        "scan.n_candidates",
        F.size("scan.secrets").cast("long").alias("n_secrets"),
        "scan.secrets",
        F.sha2(F.coalesce("scan.redacted", text_or_empty()), 256).alias(
            "redacted_sha256"
        ),
    )
