"""Test that all operators and stages handle nulls, blanks, long texts, duplicates, empty tables and extra columns consistently."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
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
from fleetpace.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import make_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text

TWO_LINE_TEXT = (
    f"{generate_text(random.Random(0), 15)}\n{generate_text(random.Random(1), 15)}"
)
LONG_TEXT = f"{generate_text(random.Random(2), 400_000, 'uvwxyz')}\n{TWO_LINE_TEXT}\nAll rights reserved."
ROWS = [
    (1, TWO_LINE_TEXT, "en", "a", 1),
    (1, TWO_LINE_TEXT, "en", "a", 1),
    (1, "a shorter version", "de", "b", 1),
    (2, TWO_LINE_TEXT, None, None, None),
    (3, None, None, "a", None),
    (4, "", "en", "a", 0),
    (5, " \n\t", "en", "a", 3),
    (6, LONG_TEXT, "de", "b", 1),
    (None, "a row without an id", "en", "c", 1),
]
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    *"row id count rank size taken kept keep_id text_sha256 toxic epoch".split(),
    "a.b",
    "c d",
]


def to_pages(docs):
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def find_two_line_leaks(docs):
    return find_leaks(
        docs,
        make_df(docs.sparkSession, [(7, TWO_LINE_TEXT)], "item_id bigint, text string"),
    )


# Each case is (operator, output expression to check, expected values for documents 1 to 6).
OPERATORS = {
    "substrings": (remove_repeated_substrings, "size(spans)", [0, 1, 0, 0, 0, 1]),
    "near copies": (near_duplicate_classes, "component_id", [1, 1, 3, 4, 5, 6]),
    "languages": (
        lambda docs: identify_languages(to_pages(docs), train_text_model(docs)),
        "text_lang",
        ["en", "en", None, None, None, "de"],
    ),
    "line runs": (remove_repeated_line_runs, "n_lines - n_deleted", [2, 0, 0, 0, 2, 2]),
    "leaks": (
        lambda docs: contamination_report(docs, find_two_line_leaks(docs)),
        "size(item_ids)",
        [1, 1, 0, 0, 0, 1],
    ),
    "mix": (
        lambda docs: plan_mix(docs, cyclic_weights(docs)),
        "taken",
        [90, 90, 0, 0, 0, 399_913],
    ),
    "licences": (
        lambda docs: scan_licenses(docs, standard_notices(docs.sparkSession)),
        "size(licenses)",
        [0, 0, 0, 0, 0, 1],
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, docs.selectExpr("doc_id", "0 AS toxic"))
        ),
        "score BETWEEN 0 AND 0.1",
        [True] * 6,
    ),
    "copies": (exact_duplicate_groups, "keep_id", [1, 1, 3, 3, 5, 6]),
    "likelihood": (
        lambda docs: score_pseudo_likelihood(docs, train_masked_model(docs)),
        "IF(pseudo_perplexity > 1, n_words, pseudo_log_likelihood)",
        [30, 30, 0, 0, 0, 400_033],
    ),
}
KEPT_BY_STAGE = {
    "toxicity": [1, 2, 3, 4, 5, 6],
    "exact_dedup": [1, 3, 5, 6],
    "near_dedup": [1, 3, 4, 5, 6],
    "decontamination": [1, 2, 3, 4, 5, 6],
    "source_mix": [1, 1, 1, 2, 2, 2, 6],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("irregular")
    for name, rows in {"irregular": ROWS, "empty": []}.items():
        extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
        make_df(spark, rows, DOCUMENTS_SCHEMA).select("*", *extra_cols).write.parquet(
            f"{data_dir}/{name}"
        )
    return {
        name: spark.read.parquet(f"{data_dir}/{name}")
        for name in ("irregular", "empty")
    }


@pytest.fixture(scope="module")
def results(spark, tiny_dir, tables):
    """Run all operators and stages concurrently, since a single small job leaves most cores idle."""
    jobs = {("operator", name): case[0] for name, case in OPERATORS.items()}
    jobs |= {
        ("stage", name): partial(stage, spark, sf_dir=tiny_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            (*key, table): pool.submit(job, docs)
            for key, job in jobs.items()
            for table, docs in tables.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_expected_row_per_id(results, name):
    result, (_, output_expr, expected) = (
        results["operator", name, "irregular"].result(),
        OPERATORS[name],
    )
    assert sorted(result.selectExpr(result.columns[0], output_expr).collect()) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("name", KEPT_BY_STAGE)
def test_stage_preserves_retained_rows(results, tables, name):
    output_rows = sorted(
        results["stage", name, "irregular"].result().collect(),
        key=lambda row: row.doc_id,
    )
    assert [row.doc_id for row in output_rows] == KEPT_BY_STAGE[name]
    if name != "source_mix":
        assert set(output_rows) <= set(tables["irregular"].collect())
    assert all(
        row[column] == column
        for row in output_rows
        for column in CONFLICTING_COLUMNS
        if column != "epoch"
    )
    assert output_rows[0].text == TWO_LINE_TEXT


@pytest.mark.parametrize(
    "job",
    [
        *(("operator", name) for name in OPERATORS),
        *(("stage", name) for name in KEPT_BY_STAGE),
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(results, job):
    empty_df, non_empty_df = (
        results[*job, table].result() for table in ("empty", "irregular")
    )
    assert empty_df.collect() == [] and empty_df.dtypes == non_empty_df.dtypes
