"""Find near-duplicate document pairs and groups with an exact Jaccard join on word shingles.

Two sets that meet the threshold must share a shingle in their prefixes (the rarest few shingles of
each), so only prefixes are joined. Length, positional and suffix filters then prune most candidate
pairs before any full set is fetched (Xiao, Wang, Lin and Yu, 2008).

A large group of near duplicates has quadratically many pairs, most of which are not needed to find
the group. The sets containing a shingle are first compared with one hub set among them. After that,
only pairs that could still merge two groups are generated, so the groups match the connected
components of the full similarity graph.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.batches import limit_arrow_batch_size
from tidebook.llm.components import find_component_roots
from tidebook.llm.frames import DOCUMENT_KEY, materialize, text_or_empty
from tidebook.llm.shingles import shingle_sets
from tidebook.operators.skew import salted_join

# Suffix tokens are hashed into 256 buckets; these columns hold the parity of each bucket's size.
_PARITY_COLUMNS = ("parity0", "parity1", "parity2", "parity3")
_POSTING_COLUMNS = ("set_id", "size", "suffix", *_PARITY_COLUMNS)
_POSTINGS_PER_TASK = 1000


class SimilarityGraph(NamedTuple):
    """A corpus similarity graph, with identical shingle sets collapsed into equivalence classes.

    ``members`` has one row per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``class_id``
    (the smallest id with the same set) and ``n_links`` (the number of documents linked to it).
    ``pairs`` has one row per pair of linked classes: ``class_a``, ``class_b`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> SimilarityGraph:
    """Build the full similarity graph. See ``near_duplicate_groups`` for semantics and edge cases.

    Exact duplicates are never expanded into pairs, and frequent shingles are salted across tasks.
    However, n distinct near duplicates still produce about n * n / 2 pairs, so prefer groups where
    they suffice. Duplicate ids can give two classes the same ``class_id``; counts remain correct.
    """
    min_jaccard = _as_fraction(threshold)
    doc_sets, sets = _build_shingle_sets(docs, width, min_jaccard)
    postings = _build_postings_with_hubs(sets, min_jaccard).drop("hub")
    other_postings = postings.withColumnRenamed("own", "other")
    joined = salted_join(
        postings, other_postings, ["token"], ["own"], rows_per_salt=_POSTINGS_PER_TASK
    )
    ordered_pairs = joined.filter("own.set_id < other.set_id")
    links = _verify_pairs(
        _filter_candidate_pairs(ordered_pairs, "own", "other", min_jaccard),
        sets,
        min_jaccard,
    )
    links = materialize(_join_pair_sets(links, sets, "rank", "copies"))
    pairs = links.selectExpr(
        "least(set_a.rank, set_b.rank).doc_id AS class_a",
        "greatest(set_a.rank, set_b.rank).doc_id AS class_b",
        "similarity",
    )
    return SimilarityGraph(_build_class_members(doc_sets, sets, links), pairs)


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_first`` per row.

    A document's set holds its distinct ``width``-word shingles with A-Z lowercased; a shorter
    document is a single shingle. Documents are linked when the Jaccard similarity of their hashed
    sets is at least ``threshold``. ``component_id`` is the smallest id in the connected component,
    and ``is_first`` flags the id and text that represent the group.

    Texts that are null or have no words have an empty set and no links. Rows that share an id are
    separate documents, and null ids sort last. Other columns are ignored.
    """
    min_jaccard = _as_fraction(threshold)
    doc_sets, sets = _build_shingle_sets(docs, width, min_jaccard)
    min_ranks = _min_rank_per_component(sets, _find_set_components(sets, min_jaccard))
    singletons = doc_sets.filter("digest IS NULL").withColumn("first", F.col("rank"))
    return singletons.unionByName(doc_sets.join(min_ranks, "digest")).selectExpr(
        *DOCUMENT_KEY,
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "first = rank AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``near_duplicate_groups``.

    Rows with the same id and text are also deduplicated, even if they have no words, using the
    other columns as the tie-breaker.
    """
    groups = near_duplicate_groups(docs, width, threshold)
    duplicate_keys = groups.filter("NOT is_first").select(
        F.struct(*DOCUMENT_KEY).alias("key")
    )
    key = F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        docs.select(key.alias("key"), F.struct("*").alias("row"))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set with its ``rank``, and the distinct sets that could be linked."""
    doc_sets = materialize(shingle_sets(limit_arrow_batch_size(docs), width, threshold))
    doc_sets = doc_sets.withColumn(
        "rank", F.struct(F.isnull("doc_id").alias("last"), *DOCUMENT_KEY)
    )
    sets = materialize(
        doc_sets.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            F.first("shared").alias("shared"),
            F.min("rank").alias("rank"),
            F.count("*").alias("copies"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    return doc_sets, sets


def _build_class_members(
    doc_sets: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each document's class and its count of links within that class and to other ones."""
    endpoints = links.selectExpr(
        "stack(2, a, set_b.copies, b, set_a.copies) AS (set_id, partners)"
    )
    link_counts = endpoints.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    classes = materialize(
        sets.join(link_counts, "set_id", "left").selectExpr(
            "digest",
            "rank.doc_id AS class_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
    )
    singletons = doc_sets.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS class_id", "0L AS n_links"
    )
    return singletons.unionByName(doc_sets.join(classes, "digest")).selectExpr(
        *DOCUMENT_KEY, "size AS n_shingles", "class_id", "n_links"
    )


def _find_set_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node`` and component ``root`` for linked sets, verifying each pair at most once."""
    postings = _build_postings_with_hubs(sets, threshold)
    hub_pairs = materialize(_filter_candidate_pairs(postings, "own", "hub", threshold))
    roots = find_component_roots(
        _verify_pairs(hub_pairs, sets, threshold).select("a", "b")
    )

    grouped = _with_root(postings, roots, "own.set_id", "group")
    grouped = _with_root(grouped, roots, "hub.set_id", "hub_group")
    grouped = materialize(
        grouped.selectExpr("token", "own", "group", "group != hub_group AS outside")
    )
    unmatched = grouped.filter("outside").selectExpr(
        "token", "own AS other", "group AS other_group"
    )
    joined = salted_join(
        grouped, unmatched, ["token"], ["own"], rows_per_salt=_POSTINGS_PER_TASK
    )
    cross_group = joined.filter(
        "if(outside, group < other_group, group != other_group)"
    )
    unverified = _filter_candidate_pairs(cross_group, "own", "other", threshold).join(
        hub_pairs, ["a", "b"], "left_anti"
    )
    new_links = _verify_pairs(unverified, sets, threshold).select("a", "b")
    return (
        roots if new_links.isEmpty() else find_component_roots(roots.union(new_links))
    )


def _build_postings_with_hubs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix tokens with their ``own`` posting and the token's ``hub`` posting.

    The hub is the set in which the token has the earliest relative position. It has the fewest
    rarer shingles, so among near duplicates it is the least edited. A posting is pruned if its
    token occurs too late to meet the threshold even with the smallest set containing that token.
    """
    schema = ", ".join(f"{name} long" for name in ("token", *_POSTING_COLUMNS))
    postings = materialize(
        sets.select("set_id", "size", "shared")
        .mapInArrow(
            lambda batches: _generate_prefix_postings(batches, threshold), schema
        )
        .select("token", F.struct(*_POSTING_COLUMNS).alias("own"))
    )
    hubs = materialize(
        postings.groupBy("token")
        .agg(
            F.expr("max(struct(own.suffix / own.size, own)).own AS hub"),
            F.min("own.size").alias("smallest"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
    )
    can_match = _meets_threshold(
        F.expr("own.suffix + 1"), F.expr("own.size + smallest"), threshold
    )
    return materialize(
        postings.join(hubs, "token").filter(can_match).select("token", "own", "hub")
    )


def _generate_prefix_postings(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Emit a posting per prefix token, with the length and bucket parities of the suffix after it.

    Unique shingles sort first and count towards the prefix length, but are not emitted.
    """
    for batch in batches:
        postings = [np.empty((0, 1 + len(_POSTING_COLUMNS)), np.int64)]
        for set_id, size, shared in zip(*batch.to_pydict().values()):
            tokens = np.frombuffer(shared, np.int64)
            positions = np.arange(len(tokens))
            bucket_bits = np.zeros((len(tokens), len(_PARITY_COLUMNS)), np.int64)
            bucket_bits[positions, (tokens >> 6) % len(_PARITY_COLUMNS)] = 1 << (
                tokens & 63
            )
            running_xor = np.bitwise_xor.accumulate(bucket_bits)
            columns = np.broadcast_arrays(tokens, set_id, size, positions[::-1])
            prefix_len = len(tokens) - math.ceil(threshold * size) + 1
            postings.append(
                np.column_stack([*columns, running_xor ^ running_xor[-1]])[:prefix_len]
            )
        yield pa.record_batch(
            list(np.concatenate(postings).T), ["token", *_POSTING_COLUMNS]
        )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _filter_candidate_pairs(
    joined: DataFrame, left_col: str, right_col: str, threshold: Fraction
) -> DataFrame:
    """Filter postings joined on token by length, position and suffix into distinct pairs ``a < b``.

    Each filter gives an upper bound on the overlap, assuming this is the sets' first common token.
    Every bucket in which the suffixes differ in parity contains a token found in only one of them.
    """
    x, y = F.col(left_col), F.col(right_col)
    hamming_distance = sum(
        F.bit_count(x[name].bitwiseXOR(y[name])) for name in _PARITY_COLUMNS
    )
    length_bound = F.least(x["size"], y["size"])
    position_bound = 1 + F.least(x["suffix"], y["suffix"])
    suffix_bound = 1 + F.shiftright(x["suffix"] + y["suffix"] - hamming_distance, 1)
    bound = F.least(length_bound, position_bound, suffix_bound)
    ids = (x["set_id"], y["set_id"])
    return (
        joined.filter(
            (ids[0] != ids[1])
            & _meets_threshold(bound, x["size"] + y["size"], threshold)
        )
        .select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose full sets meet the threshold, with their Jaccard ``similarity``."""
    # Nondeterministic so the optimiser does not evaluate it in both the filter and the projection.
    overlap_udf = F.arrow_udf(_intersection_sizes, "long").asNondeterministic()
    overlaps = _join_pair_sets(pairs, sets, "size", "shared").select(
        *("a", "b"),
        overlap_udf("set_a.shared", "set_b.shared").alias("overlap"),
        F.expr("set_a.size + set_b.size AS sizes"),
    )
    verified = overlaps.filter(
        _meets_threshold(F.col("overlap"), F.col("sizes"), threshold)
    )
    return materialize(
        verified.selectExpr("a", "b", "overlap / (sizes - overlap) AS similarity")
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` of the sets ``a`` and ``b`` as the structs ``set_a`` and ``set_b``."""
    for side in "ab":
        lookup = sets.select(
            F.col("set_id").alias(side), F.struct(*columns).alias(f"set_{side}")
        )
        pairs = pairs.join(lookup, side)
    return pairs


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    def count_overlap(left_tokens: bytes, right_tokens: bytes) -> int:
        tokens = np.sort(np.frombuffer(left_tokens + right_tokens, np.int64))
        return np.count_nonzero(tokens[1:] == tokens[:-1])

    return pa.array(map(count_overlap, left.to_pylist(), right.to_pylist()), pa.int64())


def _with_root(
    df: DataFrame, roots: DataFrame, set_id_col: str, output_col: str
) -> DataFrame:
    return (
        df.withColumn("node", F.col(set_id_col))
        .join(roots, "node", "left")
        .withColumn(output_col, F.coalesce("root", "node"))
        .drop("node", "root")
    )


def _min_rank_per_component(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each set's ``digest`` to ``first``, the minimum document rank in its component."""
    members = _with_root(
        sets.select("set_id", "digest", "rank"), roots, "set_id", "group"
    )
    min_ranks = materialize(members.groupBy("group").agg(F.min("rank").alias("first")))
    return members.join(min_ranks, "group").select("digest", "first")
