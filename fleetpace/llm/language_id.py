"""Bayesian language identification for web pages, using text, markup and pages with related URLs.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | host, domain, suffix)

The text likelihood comes from byte trigram counts over labelled documents. The other two factors are estimated from
the input pages by summing text-only probabilities per declared language, suffix, domain and host. Each URL level
is smoothed towards its parent level, and each page is scored against leave-one-out sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpace.llm.arrays import raw_bytes, rebatch_by_text_size
from fleetpace.llm.corpus import (
    deduplicate_by_id,
    materialize,
    select_texts,
    sanitize_text,
)

MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_BYTES_AT_ONCE = 1 << 18
_SPACE = ord(" ")
# Lowercase ASCII letters, preserve non-ASCII bytes, and map everything else to a space.
_BYTE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalpha() else _SPACE for byte in range(128)],
    np.uint8,
)
_BYTE_FOLD_TABLE = np.append(_BYTE_FOLD_TABLE, np.arange(128, 256, dtype=np.uint8))

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    # The lookahead runs only once per tag and allows the attributes in either order.
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)

# Country-code TLDs where each language is dominant.
_TLDS_BY_LANGUAGE = {
    "de": ("de", "at", "li"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Priors, updated from the input pages: a language's odds multiplier under its TLDs, and the accuracy of declarations.
_TLD_PRIOR_ODDS = 20.0
_DECLARATION_ACCURACY = 0.9


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the text index and hash bucket of the byte trigram centred on each letter."""
    data, offsets = raw_bytes(texts)
    padded = np.insert(_BYTE_FOLD_TABLE[data], offsets, _SPACE)
    boundaries = offsets + np.arange(len(offsets))
    for start in range(0, len(padded) - 2, _BYTES_AT_ONCE):
        chunk = padded[start : start + _BYTES_AT_ONCE + 2].astype(np.uint32)
        is_letter = chunk[1:-1] != _SPACE
        codes = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[is_letter]
        text_indices = np.arange(len(texts)).repeat(
            np.diff(boundaries.clip(start, start + len(is_letter)))
        )
        yield text_indices[is_letter], codes * np.uint32(0x9E3779B1) >> (
            32 - _BUCKET_BITS
        )


@dataclass(frozen=True)
class TextModel:
    """Byte trigram model with a log-probability per language and hash bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language likelihoods normalized to sum to 1, or all zeros if it has no letters."""
        log_scores = np.zeros((len(texts), len(self.languages)))
        for text_indices, buckets in _trigrams(texts):
            log_scores += np.stack(
                [
                    np.bincount(text_indices, row[buckets], len(texts))
                    for row in self.log_probabilities
                ],
                axis=1,
            )
        # Each byte appears in three trigrams, so divide by 3 to count it once.
        likelihoods = np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / 3)
        return (
            likelihoods
            / likelihoods.sum(axis=1, keepdims=True)
            * log_scores.any(axis=1, keepdims=True)
        )


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages << _BUCKET_BITS, np.int64)
    for batch in rebatch_by_text_size(batches):
        for text_indices, buckets in _trigrams(batch["text"]):
            np.add.at(
                counts,
                batch["language"].to_numpy()[text_indices] << _BUCKET_BITS | buckets,
                1,
            )
    yield pa.record_batch({"cell": counts.nonzero()[0], "count": counts[counts > 0]})


def train_text_model(docs: DataFrame) -> TextModel:
    """Train a trigram model on documents with a ``lang``. Raise ``ValueError`` above ``MAX_LANGUAGES`` labels."""
    labelled = select_texts(docs, "lang").filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    if languages:
        label_encoded = labelled.select(
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
            "text",
        )
        partial_counts = label_encoded.mapInArrow(
            partial(_count_trigrams, languages=len(languages)),
            "cell bigint, count bigint",
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Give unseen trigrams the same probability in every language, so an unknown script favours none of them.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        tuple(languages),
        np.log(0.99 * frequencies + 0.01 / counts.shape[1]).astype(np.float32),
    )


def _extract_page_features(pages: DataFrame) -> DataFrame:
    html = sanitize_text("html")
    declared_lang = F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    host = F.lower(
        F.regexp_extract(
            sanitize_text("url"), r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    return (
        deduplicate_by_id(pages, "page_id", "html")
        .select(
            "page_id",
            F.lower(declared_lang).alias("declared_lang"),
            F.rtrim(host, F.lit(".")).alias("host"),
            F.regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
        )
        .withColumn(
            "domain",
            F.regexp_extract(
                "host", r"(?<![^.])[^.]+\.(?:(?:com?|org|ac|gov)\.\w\w|[^.]+)$", 0
            ),
        )
        .withColumn("suffix", F.regexp_extract("host", r"\.(\p{L}[^.]*)$", 1))
    )


def _score_texts(
    batches: Iterator[pa.RecordBatch], model: TextModel
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shares = model.shares(batch["text"])
        shares_array = pa.ListArray.from_arrays(
            np.arange(0, shares.size + 1, shares.shape[1]), shares.ravel()
        )
        yield batch.drop_columns("text").append_column("shares", shares_array)


def _normalize(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(values, lambda x: x / total),
    )


def _elementwise_product(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _sum_shares(languages: tuple[str, ...]) -> Column:
    return F.array(
        *(
            F.coalesce(F.sum(F.col("shares")[index]), F.lit(0.0))
            for index in range(len(languages))
        )
    )


def _with_leave_one_out_shares(
    df: DataFrame, scored_pages: DataFrame, key: str, languages: tuple[str, ...]
) -> DataFrame:
    """Set ``others`` to the summed shares of all other pages with the same ``key``, or zeros if the key is missing."""
    sums = (
        scored_pages.filter(F.col(key) != "")
        .groupBy(key)
        .agg(_sum_shares(languages).alias("sums"))
    )
    leave_one_out = F.zip_with(
        F.coalesce("sums", "shares"),
        "shares",
        lambda total, share: F.greatest(total - share, F.lit(0.0)),
    )
    # Materializing forces a new shuffle for the join, which lets Spark split the skewed partition of a very large host.
    return (
        df.join(materialize(sums), key, "left")
        .withColumn("others", leave_one_out)
        .drop("sums")
    )


def _smooth_with_prior(prior: Column | str, prior_strength: float) -> Column:
    return F.zip_with(
        "others",
        prior,
        lambda observed, prior_prob: observed + prior_strength * prior_prob,
    )


def _with_url_prior(
    df: DataFrame,
    scored_pages: DataFrame,
    languages: tuple[str, ...],
    prior_strength: float,
) -> DataFrame:
    global_counts = [
        total + 1 for total in scored_pages.agg(_sum_shares(languages)).first()[0]
    ]
    tld_matches = [
        F.col("suffix").isin(*_TLDS_BY_LANGUAGE.get(language, ()))
        for language in languages
    ]
    odds = F.array(
        *(
            F.when(condition, _TLD_PRIOR_ODDS).otherwise(1.0)
            for condition in tld_matches
        )
    )
    df = df.withColumn(
        "prior", _normalize(_elementwise_product(F.lit(global_counts), odds))
    )
    for level in ("suffix", "domain", "host"):
        df = _with_leave_one_out_shares(df, scored_pages, level, languages)
        df = df.withColumn(
            "prior", _normalize(_smooth_with_prior("prior", prior_strength))
        )
    return df


def _with_markup_likelihood(
    scored_pages: DataFrame, languages: tuple[str, ...], prior_strength: float
) -> DataFrame:
    declared_totals = (
        scored_pages.filter("declared_lang IS NOT NULL")
        .agg(_sum_shares(languages))
        .first()[0]
    )
    error_prob = (1 - _DECLARATION_ACCURACY) / len(languages)
    declared_matches = [F.col("declared_lang") == language for language in languages]
    prior = F.array(
        *(
            F.when(condition, _DECLARATION_ACCURACY).otherwise(error_prob)
            for condition in declared_matches
        )
    )
    smoothed_totals = F.zip_with(
        F.lit(declared_totals),
        "shares",
        lambda total, share: total - share + prior_strength,
    )
    likelihood = F.zip_with(
        _smooth_with_prior(prior, prior_strength),
        smoothed_totals,
        lambda count, total: count / total,
    )
    markup = F.when(F.isnull("declared_lang"), F.lit([1.0] * len(languages))).otherwise(
        likelihood
    )
    return _with_leave_one_out_shares(
        scored_pages, scored_pages, "declared_lang", languages
    ).withColumn("markup", markup)


def identify_languages(
    pages: DataFrame, model: TextModel, prior_strength: float = 4.0
) -> DataFrame:
    """Predict the language of each ``(page_id, url, html)`` page.

    Returns ``(page_id, lang, confidence, text_lang, declared_lang, host_lang, host)``. ``lang`` is the most probable
    of the model's languages, with ties broken alphabetically, and ``confidence`` is its posterior probability. The
    next three columns give the language indicated by the text, markup and URL individually. ``prior_strength`` is
    the pseudocount, in pages, given to a prior or a parent URL level.

    A null or unparseable URL, a missing declaration or a null or empty page contributes no evidence. If the model
    has no languages, all predicted columns are null. Rows are deduplicated by ``page_id``, rows with a null ID are
    dropped, and other columns are ignored.
    """
    features = _extract_page_features(pages)
    languages = model.languages
    if not languages:
        null_columns = (
            "string(NULL) AS lang",
            "double(NULL) AS confidence",
            "string(NULL) AS text_lang",
        )
        return features.selectExpr(
            "page_id",
            *null_columns,
            "declared_lang",
            "string(NULL) AS host_lang",
            "host",
        )

    def argmax_language(scores_col: str) -> Column:
        return F.lit(list(languages))[
            F.array_position(scores_col, F.array_max(scores_col)) - 1
        ]

    schema = f"{features.drop('text').schema.toDDL()}, shares array<double>"
    scored_pages = materialize(
        features.mapInArrow(partial(_score_texts, model=model), schema)
    )
    df = _with_url_prior(
        _with_markup_likelihood(scored_pages, languages, prior_strength),
        scored_pages,
        languages,
        prior_strength,
    )
    has_text = F.array_max("shares") > 0
    metadata_scores = _elementwise_product("prior", "markup")
    posterior = _normalize(
        F.when(has_text, _elementwise_product(metadata_scores, "shares")).otherwise(
            metadata_scores
        )
    )
    return df.withColumn("posterior", posterior).select(
        "page_id",
        argmax_language("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
        F.when(has_text, argmax_language("shares")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("host_lang"),
        "host",
    )
