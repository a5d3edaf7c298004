"""Detect licence notices anywhere in a text using only DataFrame operations.

Texts and templates are tokenized into word shingles. A template's *stride* is its length plus slack for insertions,
rounded up to a power of two. For each stride in use, a text is covered by sliding windows two strides long with 50%
overlap, so every notice fits entirely in one window. MinHash LSH retrieves candidate templates, which are verified
by exact containment: the fraction of the template's shingles present in the window.

Shingles that occur in no template cannot contribute to containment, so they are filtered out as the text is read.
This can only increase a window's similarity to its template, and avoids shuffling the texts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.corpus import materialize, select_texts, sanitize_text
from fleetpace.operators.skew import join_lookup

_BAND_ROWS = 2
_INSERTION_SLACK_FACTOR = 1.25


def bands_needed(
    template_size: Column, window_size: Column, min_containment: float, miss_rate: float
) -> Column:
    """Return the number of LSH bands needed to miss a contained template with probability at most ``miss_rate``.

    Assumes the worst case, where the rest of the window is filled with unrelated shingles.
    """
    intersection_size = template_size * min_containment
    min_jaccard = intersection_size / (window_size + template_size - intersection_size)
    return F.ceil(math.log(miss_rate) / F.log1p(-F.pow(min_jaccard, _BAND_ROWS))).cast(
        "int"
    )


def _shingles(texts: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return one row per lowercase word ``shingle``, with the ``keys`` and the ``position`` of its first word."""
    tokenized = texts.select(
        *keys,
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0).alias("words")
    )
    shingle_count = F.greatest(F.size("words") - size + 1, F.lit(0))
    ngram_array = F.arrays_zip(
        *(F.slice("words", offset + 1, shingle_count) for offset in range(size))
    )
    ngrams = tokenized.select(
        *keys, F.posexplode(ngram_array).alias("position", "gram")
    )
    shingle = F.concat_ws(" ", *(F.col("gram")[str(offset)] for offset in range(size)))
    return ngrams.select(*keys, "position", shingle.alias("shingle"))


def _band_keys() -> Column:
    """Explode a row into one LSH key for each of its ``bands``, using the MinHash values of its ``shingles``."""

    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles", lambda shingle: F.xxhash64(band, F.lit(row), shingle)
            )
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            "stride", band, *(min_hash(band, row) for row in range(_BAND_ROWS))
        )

    return F.explode(F.transform(F.sequence(F.lit(1), "bands"), hash_band))


def _template_shingle_sets(templates: DataFrame, shingle_size: int) -> DataFrame:
    valid_templates = templates.filter("license IS NOT NULL").select(
        "license", sanitize_text().alias("text")
    )
    stride = F.pow(
        2, F.ceil(F.log2((F.max("position") + 1) * _INSERTION_SLACK_FACTOR))
    ).cast("int")
    return (
        _shingles(
            valid_templates.withColumn("template", F.xxhash64("license", "text")),
            shingle_size,
            "template",
            "license",
        )
        .groupBy("template", "license")
        .agg(F.collect_set("shingle").alias("shingles"), stride.alias("stride"))
    )


def _candidate_windows(
    hits: DataFrame, strides: list, min_containment: float
) -> DataFrame:
    """Return the windows with enough template shingles to match the smallest template of their stride."""
    fields = ("stride", "bands", "smallest")
    stride_configs = F.array(
        *(F.struct(*(F.lit(row[name]) for name in fields)) for row in strides)
    )
    return (
        hits.select(
            "*",
            F.inline(
                stride_configs.cast(
                    "array<struct<stride: int, bands: int, smallest: int>>"
                )
            ),
        )
        .withColumn(
            "window",
            F.explode(
                F.expr(
                    "sequence(greatest(position div stride - 1, 0), position div stride)"
                )
            ),
        )
        .groupBy("doc_id", "window", *fields)
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "shingle"))).alias("hits")
        )
        .withColumn("shingles", F.array_distinct("hits.shingle"))
        .filter(F.size("shingles") / F.col("smallest") >= min_containment)
    )


def _verify_candidates(
    candidates: DataFrame, min_containment: float, shingle_size: int
) -> DataFrame:
    """Return the best qualifying ``match`` per document and template: highest containment, then earliest position."""
    hit_positions = F.filter(
        "hits", lambda hit: F.array_contains("shingles", hit["shingle"])
    )["position"]
    intersection_size = F.size(F.array_intersect("hits.shingle", "shingles"))
    match = F.struct(
        F.array_min(hit_positions).alias("start_word"),
        (F.array_max(hit_positions) + shingle_size).alias("end_word"),
        "license",
        (intersection_size / F.size("shingles")).alias("containment"),
        intersection_size.alias("shared_shingles"),
    )
    sort_key = F.struct(
        -F.col("match.containment"), "match.start_word", "match.end_word"
    )
    return (
        candidates.select("doc_id", "template", match.alias("match"))
        .filter(F.col("match.containment") >= min_containment)
        .groupBy("doc_id", "template")
        .agg(F.min_by("match", sort_key).alias("match"))
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-scoring match, since related licences share most of their text."""

    def score(match: Column) -> Column:
        return F.array(match["containment"], match["shared_shingles"])

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start_word"] < match["end_word"]) & (
            match["start_word"] < other["end_word"]
        )
        return overlaps & (score(other) > score(match))

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    shingle_size: int = 3,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Match ``(license, text)`` templates against each document and return ``(doc_id, licenses, matches)``.

    A template matches when a window contains at least ``min_containment`` of its shingles, ignoring case and
    punctuation. ``miss_rate`` bounds the false negative rate of retrieval. ``matches`` holds each template's best
    span in word offsets, and ``licenses`` the sorted licence names. Both are empty if nothing matches, including for
    null and empty texts. Overlapping matches with equal scores are all kept. Templates with a null ``license`` or
    fewer than ``shingle_size`` words never match.

    Rows are deduplicated by ``doc_id``, rows with a null ID are dropped, and other columns are ignored.
    """
    texts = select_texts(docs)
    template_sets = materialize(_template_shingle_sets(templates, shingle_size))
    min_template_size = F.min(F.size("shingles"))
    bands = bands_needed(
        min_template_size, 2 * F.col("stride"), min_containment, miss_rate
    )
    strides = template_sets.groupBy("stride").agg(
        min_template_size.alias("smallest"), bands.alias("bands")
    )
    lsh_index = materialize(
        template_sets.join(strides, "stride").select(
            "template", _band_keys().alias("band_key")
        )
    )

    template_shingles = template_sets.select(
        F.explode("shingles").alias("shingle")
    ).distinct()
    hits = join_lookup(
        _shingles(texts, shingle_size, "doc_id"), template_shingles, ["shingle"], "semi"
    )
    # Strides are powers of two, so there are at most 31 rows to collect.
    window_bands = _candidate_windows(hits, strides.collect(), min_containment).select(
        "doc_id", "hits", _band_keys().alias("band_key")
    )
    candidates = (
        join_lookup(window_bands, lsh_index, ["band_key"]).drop("band_key").distinct()
    )
    doc_matches = (
        _verify_candidates(
            join_lookup(candidates, template_sets, ["template"]),
            min_containment,
            shingle_size,
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
        .withColumn("matches", _resolve_overlapping_matches(F.col("matches")))
    )
    return (
        texts.join(doc_matches, "doc_id", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
            "matches",
        )
    )
