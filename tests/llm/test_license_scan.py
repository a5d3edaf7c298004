"""Test that license notices are detected at any offset and that similar licenses are distinguished."""

import random

from pyspark.sql import functions as F

from fleetpace.llm import queries
from fleetpace.llm.license_notices import standard_notices
from fleetpace.llm.license_scan import bands_needed, scan_licenses
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_text,
    run_corpus_sql,
    words,
)

TEMPLATES_SCHEMA = "license string, text string"


def test_each_standard_notice_matches_only_its_own_license(spark):
    rng = random.Random(0)
    notices = collect_rows(standard_notices(spark))
    texts = [
        f"{generate_text(rng, rng.randrange(99))}\n# {text.upper()} {generate_text(rng, 9)}"
        for _, text in notices
    ]
    rows_by_id = collect_by_id(
        scan_licenses(make_documents(spark, texts), standard_notices(spark))
    )
    assert [rows_by_id[doc_id].licenses for doc_id in range(len(texts))] == [
        [name] for name, _ in notices
    ]


def test_containment_threshold_applies_at_every_offset(spark):
    rng = random.Random(1)
    template = words(rng, 22)
    other_template = words(rng, 60)
    template_rows = [
        ("x", " ".join(template)),
        ("rival", " ".join(other_template)),
        ("x", None),
        (None, "a b c"),
    ]
    templates = make_df(spark, template_rows, TEMPLATES_SCHEMA)
    # Pad the windows with parts of another template, which is the worst case for LSH banding.
    texts = [
        " ".join(other_template[:offset] + template[:prefix_len] + other_template[:20])
        for prefix_len in (18, 17)
        for offset in range(40)
    ]
    texts.append(" ".join(template[:12] + words(rng, 300) + template[10:]))
    matches = scan_licenses(make_documents(spark, texts), templates).select(
        "doc_id", F.inline("matches")
    )
    assert_same_rows(
        matches, [(offset, offset, offset + 18, "x", 0.8, 16) for offset in range(40)]
    )


def test_uses_fewest_bands_that_meet_worst_case_false_negative_rate(spark):
    num_bands = (
        spark.range(1).select(bands_needed(F.lit(20), F.lit(64), 0.8, 1e-3)).first()[0]
    )
    band_miss_prob = 1 - (16 / 68) ** 2
    assert band_miss_prob**num_bands <= 1e-3 < band_miss_prob ** (num_bands - 1)


def test_empty_templates_return_no_matches(spark):
    result = scan_licenses(
        make_documents(spark, ["All rights reserved."]),
        make_df(spark, [], TEMPLATES_SCHEMA),
    )
    assert collect_rows(result) == [(0, [], [])]


def test_query_matches_reference_sql(spark, sample_dir):
    expected_sql = queries.load_expected_sql("verbatim_licenses")
    assert_same_rows(
        queries.license_scan(spark, sample_dir).drop("matches"),
        run_corpus_sql(expected_sql, sample_dir),
    )
