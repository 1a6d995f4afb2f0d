"""Secret scanning: permissive regexes find candidates and a random forest drops false positives.

The model is small enough to serialise with each task, so a scan is one pass with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidebook.llm.batches import limit_arrow_batch_size
from tidebook.llm.forest import Forest, train_forest
from tidebook.llm.frames import deterministic_sample, unique_column_name
from tidebook.llm.secret_features import CANDIDATE, Finding, find_candidates, features

REDACTED = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "array<struct<kind string, value string, before string, after string, path string>>"
)
_SCAN_SCHEMA = """struct<
    n_candidates long,
    secrets array<struct<start long, end long, kind string, probability double>>,
    redacted string
>"""


def extract_findings(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return every candidate with its ``doc_id`` and context, for manual ``is_secret`` labelling.

    The output contains the candidates in plaintext, so protect it like the secrets themselves.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def extract_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        candidates_by_text = _iter_candidates_by_text(texts, paths)
        return pa.array(
            [
                [finding for _, finding in candidates]
                for _, candidates in candidates_by_text
            ],
            arrow_type,
        )

    return limit_arrow_batch_size(docs).select(
        "doc_id", F.inline(extract_batch(*_text_and_path(path_col)))
    )


def train_secret_filter(
    labelled_findings: DataFrame, max_findings: int = 20_000, seed: int = 0
) -> Forest:
    """Train the forest on up to ``max_findings`` hash-sampled, labelled ``extract_findings`` rows.

    Rows with a null ``is_secret`` are dropped, and other nulls are treated as empty strings.
    """
    columns = [F.coalesce(name, F.lit("")).alias(name) for name in Finding._fields]
    valid_findings = labelled_findings.select(
        *columns, F.col("is_secret").cast("boolean")
    ).dropna()
    sample = deterministic_sample(valid_findings, max_findings).collect()
    labels = np.array([row.is_secret for row in sample], float)
    if len(set(labels)) < 2:
        raise ValueError("training needs both secrets and false alarms")
    feature_rows = np.array([features(Finding(*row[:-1])) for row in sample])
    return train_forest(feature_rows, labels, seed=seed)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    min_probability: float = 0.5,
    path_col: str = "source",
    output_col: str = "scan",
) -> DataFrame:
    """Scan each full text for secrets, adding or replacing the struct column ``output_col``.

    Its fields are ``n_candidates``; ``secrets``, the candidates scoring at least
    ``min_probability``, each with ``start`` and ``end`` (zero-based code point offsets, end
    exclusive), ``kind`` and ``probability``; and ``redacted``, the text with those secrets
    redacted, or null if there are none. ``path_col`` holds each document's path or source. Null
    texts and paths are treated as empty. Rows are scanned independently and other columns are
    preserved.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        candidates_by_text = list(_iter_candidates_by_text(texts, paths))
        feature_rows = [
            features(finding)
            for _, candidates in candidates_by_text
            for _, finding in candidates
        ]
        probabilities = iter(
            forest.probabilities(np.array(feature_rows)).tolist()
            if feature_rows
            else []
        )
        results = []
        for text, candidates in candidates_by_text:
            secrets = [
                (start, start + len(finding.value), finding.kind, probability)
                for (start, finding), probability in zip(candidates, probabilities)
                if probability >= min_probability
            ]
            results.append(
                (
                    len(candidates),
                    secrets,
                    _redact_text(text, secrets) if secrets else None,
                )
            )
        return pa.array(results, arrow_type)

    return limit_arrow_batch_size(docs).withColumn(
        output_col, scan_batch(*_text_and_path(path_col))
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    min_probability: float = 0.5,
    path_col: str = "source",
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Null texts stay null."""
    scan_col = unique_column_name(docs, "scan")
    return (
        scan_secrets(docs, forest, min_probability, path_col, scan_col)
        .withColumn("text", F.coalesce(F.col(scan_col)["redacted"], "text"))
        .drop(scan_col)
    )


def _text_and_path(path_col: str) -> list[Column]:
    return [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", path_col)
    ]


def _iter_candidates_by_text(
    texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[str, list[tuple[int, Finding]]]]:
    """Yield each text with its candidates, or ``("", [])`` if the regex does not match.

    Prefiltering in Arrow avoids scanning non-matching texts in Python.
    """
    for i, has_match in enumerate(
        pc.match_substring_regex(texts, CANDIDATE).to_pylist()
    ):
        if has_match:
            text = texts[i].as_py()
            yield text, list(find_candidates(text, paths[i].as_py()))
        else:
            yield "", []


def _redact_text(text: str, secrets: list[tuple]) -> str:
    starts = [secret[0] for secret in secrets]
    ends = [secret[1] for secret in secrets]
    return REDACTED.join(
        text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
    )
