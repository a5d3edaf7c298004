"""Named queries over the text tables. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.llm.decontamination import contamination_report, find_leaks
from fleetpace.llm.exact_dedup import exact_duplicate_groups
from fleetpace.llm.language_id import identify_languages, train_text_model
from fleetpace.llm.license_notices import standard_notices
from fleetpace.llm.license_scan import scan_licenses
from fleetpace.llm.line_dedup import remove_repeated_line_runs
from fleetpace.llm.lm_scoring import score_pseudo_likelihood, train_masked_model
from fleetpace.llm.mixing import cyclic_weights, plan_mix
from fleetpace.llm.near_dedup import near_duplicate_classes
from fleetpace.llm.substring_dedup import remove_repeated_substrings
from fleetpace.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_expected_sql(name: str) -> str:
    """Load the named DuckDB SQL, which computes all or part of an expected result from views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100-byte substrings and return each document's removal counts and a digest of what remains."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its markup, its URL and a text model trained on the documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and runs of lines from the documents, keeping the first occurrence."""
    return remove_repeated_line_runs(
        read_table(spark, data_dir, "documents"), min_lines=1
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to up to 20% of an item's words."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs,
        find_leaks(docs, read_table(spark, data_dir, "benchmark"), max_edit_share=0.2),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), standard_notices(spark)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep in each group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


_DEDUP_QUERIES = (exact_dedup, near_dedup, substring_dedup, line_dedup)
_ANNOTATION_QUERIES = (decontamination, toxicity, language_id, license_scan, lm_scores)
NAMED_QUERIES = {
    query.__name__: query
    for query in (*_DEDUP_QUERIES, *_ANNOTATION_QUERIES, source_mix)
}
