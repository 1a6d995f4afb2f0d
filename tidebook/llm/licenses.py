"""Licence detection by diagonal voting, using only built-in DataFrame functions.

A word n-gram at position ``p`` of a document that also occurs at position ``q`` of a template
votes for the diagonal ``p - q``. A verbatim copy puts all its votes on one diagonal, and every
inserted or deleted word shifts subsequent votes to an adjacent one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.llm.frames import DOCUMENT_KEY, select_keyed_texts, lower_ascii
from tidebook.llm.license_templates import TEMPLATES, Template

# A word is a sequence of ASCII alphanumerics and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Broadcast templates up to this total size; larger catalogues use a shuffle join.
_MAX_BROADCAST_CHARS = 2**21


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    min_score: float = 0.7,
    words_per_edit: int = 8,
) -> DataFrame:
    """Find every span of a document that matches a template exactly or with minor edits.

    Returns ``doc_id``, ``text_hash``, ``template``, ``label``, ``start_word``, ``end_word``
    (exclusive, zero-based) and ``score``: the number of words matched in order, divided by the
    longer of the template and span lengths. A match may drift by one word per ``words_per_edit``
    template words; shorter templates must match exactly, with each occurrence reported separately.

    Null and empty texts have no spans. A null id is treated like any other. Rows with the same id
    and text share their spans, and other columns are ignored. Only votes are shuffled, never texts.
    """
    ngrams = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size, words_per_edit
    )
    widths = sorted(row.width for row in ngrams.select("width").distinct().collect())
    if sum(len(template.text) for template in templates) <= _MAX_BROADCAST_CHARS:
        ngrams = F.broadcast(ngrams)
    votes = _build_document_ngrams(docs, widths).join(ngrams, "gram_hash")
    spans = _verify_spans(_merge_diagonals(_count_diagonal_votes(votes)))
    return spans.filter(
        F.col("score") >= F.when(F.col("drift") > 0, min_score).otherwise(1)
    ).select(*DOCUMENT_KEY, "template", "label", "start_word", "end_word", "score")


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(WORD_PATTERN), 0)


def _hash_ngram(width: int, position_col: str) -> Column:
    words = [F.get("words", F.col(position_col) + offset) for offset in range(width)]
    return F.xxhash64(F.lit(width), *words)


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    ngram_size: int,
    words_per_edit: int,
) -> DataFrame:
    """Return all template n-grams. A template shorter than ``ngram_size`` is a single n-gram."""
    template_array = F.array(
        *(F.struct(*map(F.lit, template)) for template in templates)
    )
    hashes = F.array(*(_hash_ngram(width + 1, "place") for width in range(ngram_size)))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(template_array).alias("template", "label", "text"))
        .select("template", "label", _words("text").alias("words"))
        .withColumn("length", F.size("words"))
        .withColumn("width", F.least("length", F.lit(ngram_size)))
        .filter("length > 0")
        .withColumn("place", F.explode(F.expr("sequence(0, length - width)")))
        .select(
            F.element_at(hashes, F.col("width")).alias("gram_hash"),
            F.expr("slice(words, place + 1, width) AS expected"),
            F.expr(f"length DIV {words_per_edit} AS drift"),
            *("template", "label", "length", "width", "place"),
        )
    )


def _build_document_ngrams(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Hash every document n-gram for each width used by the templates."""
    hashes = F.array(*(_hash_ngram(width, "position") for width in widths))
    return (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, _words("text").alias("words"))
        .withColumn(
            "position", F.explode(F.expr("sequence(0, greatest(size(words) - 1, 0))"))
        )
        .withColumn("gram_hash", F.explode(hashes))
    )


_MATCH_KEY = (*DOCUMENT_KEY, "template", "label", "length", "drift")


def _count_diagonal_votes(votes: DataFrame) -> DataFrame:
    """Collect the distinct votes on each diagonal, at most one per template position."""
    vote_expr = """struct(
        position, place, width, slice(words, position + 1, width) AS found, expected
    ) AS vote"""
    return (
        votes.selectExpr(*_MATCH_KEY, "position - place AS diagonal", vote_expr)
        .groupBy(*_MATCH_KEY, "diagonal")
        .agg(F.collect_set("vote").alias("votes"))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the votes of consecutive diagonals whose gap is within the template's allowed drift."""
    window = Window.partitionBy(*_MATCH_KEY).orderBy("diagonal")
    is_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    return (
        diagonals.withColumn("span", F.count_if(is_new_span).over(window))
        .groupBy(*_MATCH_KEY, "span")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Score each span by the words that match the template in order, excluding hash collisions."""
    alignment_expr = """aggregate(
        filter(votes, vote -> vote.found = vote.expected),
        struct(0 AS agreed, 0 AS end_word, 0 AS end_place),
        (done, vote) -> if(
            vote.place + vote.width <= done.end_place,
            done,
            struct(
                done.agreed + vote.width
                    + least(0, vote.position - done.end_word, vote.place - done.end_place)
                    AS agreed,
                vote.position + vote.width AS end_word,
                vote.place + vote.width AS end_place
            )
        )
    ) AS walk"""
    return spans.selectExpr(
        *_MATCH_KEY, "votes[0].position AS start_word", alignment_expr
    ).selectExpr(
        *_MATCH_KEY,
        "start_word",
        "walk.end_word",
        "walk.agreed / greatest(length, walk.end_word - start_word) AS score",
    )
