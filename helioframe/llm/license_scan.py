"""Detect license notices using MinHash LSH over sliding windows, then verify candidates by shingle containment.

Each window has ``WINDOW`` shingles, and windows start every ``STRIDE`` words. Any ``TEMPLATE_CHUNK_SIZE`` consecutive
shingles of a notice therefore fall within one window. This gives a lower bound on their Jaccard similarity, which
determines the number of bands needed. Only built-in Spark expressions are used, and only the few words around
each candidate match are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.frames import let, text_or_empty
from helioframe.llm.license_templates import (
    STRICTNESS_ORDER,
    TEMPLATES,
    LicenseTemplate,
)

SHINGLE_WORDS = 3
WINDOW = 6
STRIDE = 4
TEMPLATE_CHUNK_SIZE = WINDOW - STRIDE + 1
MAX_BAND_KEYS = 2_000_000


def min_bands_for_recall(similarity: float, rows_per_band: int, recall: float) -> int:
    """Return the minimum number of LSH bands for sets with this similarity to collide with probability ``recall``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows_per_band)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.999,
    rows_per_band: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the detected ``licenses``, their strictest ``terms``, and ``matches`` for each input row.

    A template matches when a region of text contains at least ``min_containment`` of its shingles, ignoring case
    and punctuation. ``matches`` holds each license's highest ``containment``, and both arrays are sorted by
    license. The band count is chosen so that even the shortest template is retrieved with probability ``recall``.

    Rows without a match, including null or empty texts, get empty arrays and null ``terms``. Long texts are not
    truncated. Rows that share an id, including null, each get the combined matches for that id. Other columns
    are ignored, and empty input produces an empty result.
    """
    templates_df = _prepare_templates(docs.sparkSession, templates)
    min_length, total_length = templates_df.agg(
        F.min("length"), F.sum("length")
    ).first()
    if min_length < SHINGLE_WORDS:
        raise ValueError(f"A template needs at least {SHINGLE_WORDS} words.")
    num_bands = min_bands_for_recall(
        min(min_length - SHINGLE_WORDS + 1, TEMPLATE_CHUNK_SIZE) / WINDOW,
        rows_per_band,
        recall,
    )
    if total_length * num_bands > MAX_BAND_KEYS:
        raise ValueError(
            f"The templates make over {MAX_BAND_KEYS} band keys to broadcast; scan for them in parts."
        )

    doc_id = F.col(id_col).alias("doc_id")
    tokenized_df = docs.select(
        doc_id, _tokenize(text_or_empty(text_col)).alias("words")
    )
    regions_df = _find_candidate_regions(
        tokenized_df, templates_df, num_bands, rows_per_band
    )
    containment = F.size(
        F.array_intersect("shingles", let(F.col("region"), _shingles))
    ) / F.size("shingles")
    verified_df = (
        regions_df.join(F.broadcast(templates_df), "template")
        .groupBy("doc_id", "license", "terms")
        .agg(F.max(containment).alias("containment"))
        .where(F.col("containment") >= min_containment)
        .groupBy(F.col("doc_id").alias("matched_id"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("license", "terms", "containment"))
            ).alias("matches")
        )
    )

    matches = F.coalesce("matches", F.array())
    strictest_terms = F.coalesce(
        *(
            F.when(F.array_contains(matches["terms"], terms), terms)
            for terms in reversed(STRICTNESS_ORDER)
        )
    )
    joined_df = docs.select(doc_id).join(
        verified_df, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left"
    )
    return joined_df.select(
        "doc_id",
        matches["license"].alias("licenses"),
        strictest_terms.alias("terms"),
        matches.alias("matches"),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates:
        raise ValueError("Give at least one template.")
    fields = [
        F.lit([getattr(template, name) for template in templates]).alias(name)
        for name in LicenseTemplate._fields
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.arrays_zip(*fields)).alias("template", "entry")
    )
    tokenized_df = templates_df.select(
        "template",
        "entry.license",
        "entry.terms",
        _tokenize(F.col("entry.wording")).alias("words"),
    )
    return tokenized_df.withColumns(
        {"length": F.size("words"), "shingles": let(F.col("words"), _shingles)}
    )


def _find_candidate_regions(
    docs: DataFrame, templates_df: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return the ``region`` of words around each window that shares a band key with a ``template`` chunk."""

    def explode_start_offsets(span: int, stride: int) -> Column:
        last_start = F.size("words") - SHINGLE_WORDS - span + 1
        return F.explode(
            F.sequence(F.lit(0), F.greatest(last_start, F.lit(0)), F.lit(stride))
        )

    # Group to one row per key so the join does a single lookup per key; the few hits are exploded afterwards.
    index_df = (
        _compute_band_keys(
            templates_df.withColumn(
                "start", explode_start_offsets(TEMPLATE_CHUNK_SIZE, 1)
            ),
            TEMPLATE_CHUNK_SIZE,
            num_bands,
            rows_per_band,
        )
        .groupBy("band_key")
        .agg(
            F.collect_set(
                F.struct("template", "length", F.col("start").alias("offset"))
            ).alias("pieces")
        )
    )
    windows_df = _compute_band_keys(
        docs.withColumn("start", explode_start_offsets(1, STRIDE)),
        WINDOW,
        num_bands,
        rows_per_band,
    )
    hits_df = windows_df.join(F.broadcast(index_df), "band_key").select(
        "doc_id", "words", "start", F.inline("pieces")
    )

    # Align region starts to a grid so that the many hits for one notice deduplicate to one or two regions.
    margin = F.expr(f"cast(length div 4 as int) + {WINDOW}")
    earliest_start = F.greatest(F.col("start") - F.col("offset") - margin, F.lit(0))
    region = F.slice(
        "words",
        earliest_start - earliest_start % margin + 1,
        F.col("length") + 3 * margin,
    )
    return hits_df.select("doc_id", "template", region.alias("region")).distinct()


def _compute_band_keys(
    df: DataFrame, num_shingles: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Explode to one row per band, with the ``band_key`` for the shingles of ``words`` beginning at ``start``.

    Representing shingles as columns and bands as rows keeps the work in whole-stage codegen. The shingles are
    emitted by a generator expression so that they are hashed once per window rather than once per band.
    """
    last_shingle_start = F.size("words") - SHINGLE_WORDS
    shingle_hashes = {}
    for i in range(num_shingles):
        shingle_start = F.least(F.col("start") + i, last_shingle_start)
        shingle_hashes[f"shingle_{i}"] = F.xxhash64(
            *(F.get("words", shingle_start + offset) for offset in range(SHINGLE_WORDS))
        )
    hashed_df = df.select(
        "*",
        F.inline(
            F.array(
                F.struct(*(value.alias(name) for name, value in shingle_hashes.items()))
            )
        ),
    )
    banded_df = hashed_df.withColumn(
        "band",
        F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)).cast("array<long>")),
    )
    min_hashes = [
        F.least(
            *(
                F.xxhash64(F.col(name).bitwiseXOR(F.col("band") * rows_per_band + row))
                for name in shingle_hashes
            )
        )
        for row in range(rows_per_band)
    ]
    return banded_df.select(*df.columns, F.xxhash64(*min_hashes).alias("band_key"))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    )
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, SHINGLE_WORDS))
        )
    )
