"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet before the next one
starts. All stages but the last preserve the input schema. Null, empty and very short texts are
dropped in the first stage, and duplicate rows in the third. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.frames import materialize
from tidebook.llm.jaccard import drop_near_duplicates
from tidebook.llm.line_dedup import drop_duplicate_lines
from tidebook.llm.quality import keep_good_documents
from tidebook.llm.queries import pack_documents, read_table
from tidebook.llm.secret_examples import generate_synthetic_findings
from tidebook.llm.secret_scan import redact_secrets, train_secret_filter


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document. Rows are kept even if their text becomes empty."""
    return _with_char_count(drop_duplicate_lines(docs))


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. A text with no words forms its own group."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, keeping all rows. Nulls and texts without credentials are unchanged."""
    return _with_char_count(
        redact_secrets(docs, train_secret_filter(generate_synthetic_findings(spark)))
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences. Null and empty texts get a row with a null bin ID."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
