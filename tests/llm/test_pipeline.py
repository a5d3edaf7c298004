"""Test that each pipeline stage removes exactly the document injected for it. The injected texts are synthetic."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from fleetpace.llm import queries
from fleetpace.llm.__main__ import main
from fleetpace.llm.corpus import materialize, materialize_with_cleanup
from tests.builders import make_arrow_table
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text


def test_injected_documents_are_removed_by_expected_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 100) for _ in range(30)]
    benchmark_text = generate_text(rng, 20)
    injected = {
        "toxicity": f"{generate_text(rng, 20)} you stupid morron",
        "exact_dedup": clean_texts[0].replace(" ", "\n"),
        "near_dedup": f"{clean_texts[1]} and more",
        "decontamination": f"{generate_text(rng, 50)} {benchmark_text.replace(' ', ' well ', 2)} {generate_text(rng, 50)}",
    }
    rows = [
        (n, text, "en", "abc"[n % 3], len(text))
        for n, text in enumerate([*clean_texts, *injected.values()])
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([(2, 0)], "doc_id bigint, toxic int"),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table([(0, benchmark_text)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )

    stage_inputs = []

    def spy_on(stage):
        def stage_spy(spark, docs, sf_dir):
            stage_inputs.append(sorted(map(tuple, docs.collect())))
            return stage(spark, docs, sf_dir)

        return stage_spy

    assert [name for name, _ in corpus_pipeline.STAGES] == [*injected, "source_mix"]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert stage_inputs == [
        rows[:30] + rows[30 + stage_index :] for stage_index in range(5)
    ]
    assert [
        sum(len(row.text.split()) for row in mixed if row.source == name)
        for name in "abc"
    ] == [500, 1000, 1500]


def test_dataframe_only_operators_use_no_python_udfs_or_rdds(
    spark, tiny_dir, monkeypatch
):
    plans = []
    original_write = type(spark.range(0)).write

    def write_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(write_spy))
    for query in (queries.source_mix, queries.license_scan):
        query(spark, tiny_dir).write.format("noop").mode("overwrite").save()
    assert len(plans) > 4 and not [
        plan for plan in plans if "Python" in plan or "Arrow" in plan or "RDD" in plan
    ]


def test_named_query_runs_from_cli(spark, tiny_dir, tmp_path):
    main(["exact_dedup", tiny_dir, str(tmp_path / "groups")])
    assert (
        pq.read_table(tmp_path / "groups").num_rows
        == pq.read_metadata(f"{tiny_dir}/documents.parquet").num_rows
    )


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    files = []

    def build_even_numbers():
        numbers_df = materialize(spark.range(3))
        files.extend(Path(urlparse(file).path) for file in numbers_df.inputFiles())
        assert files and all(file.exists() for file in files)
        return numbers_df.selectExpr("2 * id AS even")

    assert sorted(
        row.even for row in materialize_with_cleanup(build_even_numbers).collect()
    ) == [0, 2, 4]
    assert not any(file.exists() for file in files)
