"""Near-duplicate detection using an exact, size-aware Jaccard join on word shingles (based on Deng, Tao and Li, 2018).

At threshold ``t``, a set of ``n`` shingles can have at most ``k = n - ceil(t * n)`` that a matching set lacks. This
allows prefix filtering: with shingles sorted by ascending frequency, two matching sets share at least one shingle
in their first ``k + 1`` and two in their first ``k + 2``.

1. Sets with more than ``k`` shingles found in no other row are pruned, and identical sets collapse into one node.
2. Small sets enumerate the two-element subsets of their prefix. Large sets scan the posting list of each shingle
   in their prefix. The size boundary between them is chosen to minimize the combined cost.
3. In a large group of near duplicates, the sets close to the group's centroid form a *core*. Jaccard distance
   satisfies the triangle inequality, so links within a core can be inferred without pairwise comparison.
4. Posting lists reference blocks of similar sets rather than individual sets. Each set is shuffled once to each
   block in its posting lists, and the two blocks are compared exactly. Candidate pairs are never materialized, and
   no task holds more than two blocks, however large a group of near duplicates is.
5. The links from all cores and tasks are merged into connected components.
"""

import math
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.llm.components import find_component_roots
from helioframe.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_texts,
    text_key,
    text_or_empty,
    unique_column_name,
)
from helioframe.llm.shingle_sets import compare_blocks, shingle_set
from helioframe.operators.reuse import Materializer, materialize, scratch_tables
from helioframe.sources.tables import create_small_dataframe

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000
# Cap the boundary search, because the number of subsets grows quadratically with set size.
MAX_SIZE_BOUNDARY = 64

_LINKS_SCHEMA = "node long, root long, links long"
_NO_CORE = -1
# Distances have floating-point error, so sets this close to a core's cutoff fall back to exact comparison.
_ROUNDING_MARGIN = 1e-9


def link_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    boundary: int | None = None,
    block_sets: int = BLOCK_SETS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its component) and ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingle sets (see ``shingle_set``) is greater than or
    equal to ``min_similarity``. Sets with fewer than ``boundary`` shingles are treated as small; by default the
    boundary is chosen by cost. Neither ``boundary`` nor ``block_sets`` affects the result.

    Null texts and texts without words have empty sets and are never linked. Long texts are not truncated. Duplicate
    rows are linked to each other and each get a result. ``component_id`` is null only if all ids in the component
    are null. Other columns are not read, and empty input gives an empty result.
    """
    projected = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    return _cluster_near_duplicates(
        projected, min_similarity, shingle_words, boundary, block_sets
    ).drop("follower")


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per connected component of ``link_near_duplicates``.

    The row with the smallest id is kept, with nulls last and ties broken by text hash. Rows are keyed on both id
    and text, so a row is not dropped just for sharing its id with a dropped row, and rows with the same id and text
    are deduplicated. Null texts are treated as empty, and empty input gives an empty result.
    """
    projected = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    key_col = unique_column_name(docs, "identity")
    clustered = _cluster_near_duplicates(
        projected, min_similarity, block_sets=block_sets, count_links=False
    )
    duplicate_keys = (
        clustered.select(F.col("follower").alias(key_col)).dropna().distinct()
    )
    keyed = docs.withColumn(
        key_col, _row_key(F.col(id_col), text_key(text_or_empty(text_col)))
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the size that minimizes the subsets enumerated by smaller sets plus the postings scanned by the rest."""
    prefix_len = F.size("prefix")
    saving = F.sum(F.col("list_entries") - prefix_len * (prefix_len - 1) / 2)
    savings_by_size = dict(
        prefixes.where(F.col("size") < MAX_SIZE_BOUNDARY)
        .groupBy("size")
        .agg(saving)
        .collect()
    )
    total_savings = list(
        accumulate(
            (savings_by_size.get(size, 0) for size in range(MAX_SIZE_BOUNDARY)),
            initial=0,
        )
    )
    return total_savings.index(max(total_savings))


def _cluster_near_duplicates(
    docs: DataFrame,
    min_similarity: float,
    shingle_words: int = SHINGLE_WORDS,
    boundary: int | None = None,
    block_sets: int = BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Return the ``link_near_duplicates`` result plus ``follower``, the key of each non-representative row."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must lie above 0 and at most at 1.")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    text = text_or_empty("text")
    # Sample 1.5x the allowed unmatched fraction: enough to prune most sets for having too many unshared shingles.
    sample_fraction = min(max((1 - threshold) * Fraction(3, 2), Fraction(1, 10)), 1)

    limit_arrow_batch_size(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as store:
        shingled = docs.select(
            "doc_id",
            text_key(text).alias("text_key"),
            shingle_set(text, shingle_words, sample_fraction).alias("set"),
        )
        rows = store(
            shingled.select(
                "doc_id",
                "text_key",
                "set.*",
                F.monotonically_increasing_id().alias("row"),
            )
        )
        nodes = store(_find_candidate_nodes(rows, threshold))
        texts = deduplicate_texts(docs, "text").drop("copies").join(nodes, "text_key")
        shingles = shingle_set(F.col("text"), shingle_words)["shingles"]
        sets = store(texts.select("node", "copies", "size", shingles.alias("shingles")))

        prefixes = store(_build_prefixes(sets, threshold, store))
        boundary = choose_size_boundary(prefixes) if boundary is None else boundary
        node_hubs = store(
            _assign_hubs(_build_signatures(prefixes, boundary, threshold), store)
        )
        cores = _find_hub_cores(
            node_hubs, sets, threshold, block_sets, count_links, store
        )
        block_pairs = _assign_block_pairs(node_hubs, cores, block_sets, store)
        links = store(_compare(block_pairs.join(sets, "node"), threshold)).unionByName(
            cores
        )
        components = store(_summarize_components(nodes, links, store))
        row_key = _row_key(F.col("doc_id"), F.col("text_key"))
        result = rows.join(components, "set_key", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(row_key != F.col("leader"), row_key).alias("follower"),
        )
        return materialize(result if count_links else result.drop("n_links"))


def _row_key(doc_id: Column, key: Column) -> Column:
    """Build the composite key that identifies rows and orders them within a component."""
    return F.struct(
        doc_id.isNull().alias("is_nameless"),
        doc_id.alias("doc_id"),
        key.alias("text_key"),
    )


def _max_unmatched_shingles(threshold: Fraction) -> Column:
    return F.expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _find_candidate_nodes(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one node per distinct candidate set. All rows sample the same hash range, so no match is missed."""
    postings = rows.select("row", F.explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("row").alias("row")
    )
    unshared_counts = (
        doc_freqs.where(F.col("holders") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("own"))
    )
    return (
        rows.where(F.col("size") > 0)
        .join(unshared_counts, "row", "left")
        .where(F.coalesce("own", F.lit(0)) <= _max_unmatched_shingles(threshold))
        .groupBy("set_key", "size")
        .agg(
            F.min("row").alias("node"),
            F.min(_row_key(F.col("doc_id"), F.col("text_key"))).alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("text_key", F.col("first.text_key"))
    )


def _build_prefixes(
    sets: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return the shared shingles among each node's rarest ``k + 2``; ``probes`` counts those in the first ``k + 1``."""
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
    )
    shared_shingles = (
        postings.join(frequencies, "shingle")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
        .withColumn(
            "probes",
            (
                _max_unmatched_shingles(threshold)
                + 1
                - (F.col("size") - F.size("shared"))
            ).cast("int"),
        )
        .where(F.col("probes") > 0)
    )
    list_lengths = F.slice("shared.sets", 1, F.col("probes"))
    return shared_shingles.select(
        "node",
        "size",
        "probes",
        F.slice("shared.shingle", 1, F.col("probes") + 1).alias("prefix"),
        F.aggregate(list_lengths, F.lit(0.0), lambda acc, length: acc + length).alias(
            "list_entries"
        ),
    )


def _build_signatures(
    prefixes: DataFrame, boundary: int, threshold: Fraction
) -> DataFrame:
    """Build join keys so that any two linked nodes share one: a shingle pair if both are small, else a single shingle.

    Small sets also emit single-shingle signatures if they are big enough to match a large set, or if one shared
    shingle is enough for a match.
    """
    prefix = F.col("prefix")
    size = F.col("size")
    empty_array = F.array().cast("array<long>")

    def hash_pairs(first: Column, index: Column) -> Column:
        return F.transform(
            F.slice(prefix, index + 2, F.size(prefix)),
            lambda second: F.xxhash64(first, second),
        )

    needs_singles = (size >= math.ceil(threshold * boundary)) | (
        size - _max_unmatched_shingles(threshold) == 1
    )
    pairs = F.when(
        size < boundary, F.flatten(F.transform(prefix, hash_pairs))
    ).otherwise(empty_array)
    singles = F.when(needs_singles, F.slice(prefix, 1, F.col("probes"))).otherwise(
        empty_array
    )
    return prefixes.select(
        "node", "size", F.explode(F.concat(pairs, singles)).alias("signature")
    )


def _assign_hubs(signatures: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``node`` that has a candidate match, with its shared ``signatures`` and its ``hub``.

    The hub is the minimum hash over the node and its candidates, so near duplicates usually share a hub.
    """
    stats = signatures.groupBy("signature").agg(
        F.min(F.xxhash64("node")).alias("hub"), F.count("*").alias("nodes")
    )
    return (
        signatures.join(store(stats.where(F.col("nodes") > 1)), "signature")
        .groupBy("node", "size")
        .agg(F.min("hub").alias("hub"), F.collect_list("signature").alias("signatures"))
    )


def _find_hub_cores(
    node_hubs: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_sets: int,
    count_links: bool,
    store: Materializer,
) -> DataFrame:
    """Return each ``node`` in an oversized hub's core, with the core's ``root`` and the node's in-core ``links`` count.

    Two sets are linked if their distances to the centroid sum to at most ``1 - threshold``. With ``count_links``,
    this must hold for every pair in a core. Otherwise it only has to hold between each set and the most central one.
    """
    hot_hubs = store(
        node_hubs.groupBy("hub")
        .agg(F.count("*").alias("nodes"))
        .where(F.col("nodes") > block_sets)
    )
    if hot_hubs.isEmpty():
        return create_small_dataframe(sets.sparkSession, [], _LINKS_SCHEMA)
    members = node_hubs.select("node", "hub").join(hot_hubs, "hub").join(sets, "node")
    distances = store(_distances_to_centre(members, store))

    distance = F.col("distance")
    max_distance = float(1 - threshold) - _ROUNDING_MARGIN
    cliques = distances.where(2 * distance <= max_distance).groupBy("hub")
    agg_exprs = (
        F.min("node").alias("root"),
        F.min("distance").alias("nearest"),
        F.sum("copies").alias("rows"),
    )
    return store(
        distances.join(store(cliques.agg(*agg_exprs)), "hub")
        .where(
            distance + (distance if count_links else F.col("nearest")) <= max_distance
        )
        .select("node", "root", (F.col("rows") - F.col("copies")).alias("links"))
    )


def _distances_to_centre(members: DataFrame, store: Materializer) -> DataFrame:
    """Compute each member's Jaccard ``distance`` to its hub's centroid: the shingles found in over half the members.

    The centroid is less than twice the mean set size, regardless of the number of members.
    """
    grouped = members.select(
        "hub", "nodes", F.explode("shingles").alias("shingle")
    ).groupBy("hub", "nodes", "shingle")
    majority_shingles = grouped.count().where(2 * F.col("count") > F.col("nodes"))
    centroids = store(
        majority_shingles.groupBy("hub").agg(F.collect_list("shingle").alias("centre"))
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre"))
    distance = 1 - intersection_size / (
        F.col("size") + F.size("centre") - intersection_size
    )
    return members.join(centroids, "hub").select(
        "hub", "node", "copies", distance.alias("distance")
    )


def _assign_block_pairs(
    node_hubs: DataFrame, cores: DataFrame, block_sets: int, store: Materializer
) -> DataFrame:
    """Pair each ``node`` and its ``block`` with every ``other`` block (including its own) it shares a signature with.

    A hub's core and non-core nodes are split into blocks separately. Nodes are joined to a signature's cores before
    its blocks, so a single filter skips all blocks in a node's own core.
    """
    labelled = node_hubs.join(
        cores.select("node", F.col("root").alias("core")), "node", "left"
    )
    grouped = labelled.fillna({"core": _NO_CORE}).withColumn(
        "group", F.xxhash64("hub", "core")
    )
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_sets, F.sum("size") / BLOCK_SHINGLES)
    )
    split_groups = store(
        grouped.groupBy("group")
        .agg(num_blocks.alias("parts"))
        .where(F.col("parts") > 1)
    )
    block_id = F.xxhash64("group", F.pmod(F.xxhash64("group", "node"), F.col("parts")))
    postings = grouped.join(split_groups, "group", "left").select(
        "node",
        "core",
        block_id.alias("block"),
        F.explode("signatures").alias("signature"),
    )
    block_postings = postings.select(
        "signature", F.col("core").alias("other_core"), F.col("block").alias("other")
    )
    blocks_by_signature = store(block_postings.distinct())
    cores_by_signature = store(blocks_by_signature.drop("other").distinct())
    return (
        postings.join(cores_by_signature, "signature")
        .where((F.col("core") == _NO_CORE) | (F.col("core") != F.col("other_core")))
        .join(blocks_by_signature, ["signature", "other_core"])
        .select("node", "block", "other")
        .distinct()
    )


def _compare(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return compare_blocks(block_pair, threshold)

    keyed = candidates.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )
    return keyed.groupBy("low_block", "high_block").applyInArrow(
        compare_block_pair, _LINKS_SCHEMA
    )


def _summarize_components(
    nodes: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Return each ``set_key`` with its component's representative row key (``leader``) and per-row ``n_links``."""
    edges = links.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    roots = find_component_roots(edges.where(F.col("root") < F.col("node")), store)
    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    representatives = store(
        node_roots.groupBy("root").agg(F.min("first").alias("leader"))
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    joined = node_roots.join(degrees, "node", "left").join(representatives, "root")
    return joined.select("set_key", "leader", n_links.alias("n_links"))
