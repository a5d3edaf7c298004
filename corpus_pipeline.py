"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then weight the sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also holds the ``labels`` and ``benchmark`` tables. All
stages but the last are filters: they return the retained rows unchanged, with all their columns.

In every stage, rows that share a ``doc_id`` count once and rows with a null id are dropped. Nulls in other columns pass
through, texts are never truncated, ties are broken by the lowest id, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetpace.llm.corpus import materialize_with_cleanup
from fleetpace.llm.decontamination import drop_contaminated
from fleetpace.llm.exact_dedup import drop_exact_duplicates
from fleetpace.llm.mixing import cyclic_weights, mix_sources
from fleetpace.llm.near_dedup import drop_near_duplicates
from fleetpace.llm.queries import read_table, build_toxicity_model
from fleetpace.llm.toxicity import drop_toxic
from fleetpace.session import ScratchTable, build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on ``labels`` scores above 0.5 for toxicity. Empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir), threshold=0.5)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the first. Null and empty texts count as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity) and all wordless texts."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 20% of its words edited. Empty texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), max_edit_share=0.2
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 over up to three epochs. Adds ``epoch`` and drops wordless texts."""
    return mix_sources(docs, cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_table = ScratchTable()
    for _, stage in STAGES:
        docs = materialize_with_cleanup(
            partial(stage, spark, docs, sf_dir), scratch_table
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as NAME.parquet",
    )
    parser.add_argument("out", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out)
