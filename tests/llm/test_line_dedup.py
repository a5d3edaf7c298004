"""Test the distributed suffix array and line deduplication against brute-force references."""

import os
import random

import pytest

from fleetpace.llm import queries
from fleetpace.llm.line_dedup import remove_repeated_line_runs
from fleetpace.llm.prefix_doubling import suffix_array
from tests.builders import make_df
from tests.llm.corpora import collect_by_id, make_documents, run_corpus_sql


def test_suffix_array_is_sorted_with_exact_lcp_values(splitting_spark):
    rng = random.Random(1)
    base = rng.choices(range(3), k=23)
    sequences = [
        base,
        base,
        base[5:],
        base[:19] + [7],
        [2] * 13,
        [9],
        rng.choices(range(50), k=30),
    ]
    sequences += [rng.choices(range(2), k=rng.randint(1, 9)) for _ in range(20)]
    # Each document holds two sequences; the second starts at position 100.
    rows = [
        (seq_index // 2, start + offset, start, start + len(sequence), symbol)
        for seq_index, sequence in enumerate(sequences)
        for start in [seq_index % 2 * 100]
        for offset, symbol in enumerate(sequence)
    ]
    symbols_df = make_df(
        splitting_spark,
        rows,
        "doc_id bigint, position int, start int, end int, symbol bigint",
    )
    actual = suffix_array(symbols_df).orderBy("place").collect()
    suffixes = [
        sequences[2 * row.doc_id + row.start // 100][row.position - row.start :]
        for row in actual
    ]
    assert len(actual) == len(rows) and suffixes == sorted(suffixes)
    assert [row.lcp for row in actual] == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def brute_force_line_dedup(texts, min_lines):
    seen, results = set(), []
    for lines in ((text or "").split("\n") for text in texts):
        non_blank, deleted = [
            index for index, line in enumerate(lines) if line.strip()
        ], set()
        for run in (
            non_blank[start : start + min_lines]
            for start in range(len(non_blank) - min_lines + 1)
        ):
            if (content := tuple(lines[index].strip() for index in run)) in seen:
                deleted.update(run)
            seen.add(content)
        results.append(
            (
                len(deleted),
                "\n".join(
                    line for index, line in enumerate(lines) if index not in deleted
                ),
            )
        )
    return results


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["menu", "menu ", "home\r", "ż", "", " "]
    texts = [
        "\n".join(
            rng.choice([*lines, str(rng.random())]) for _ in range(rng.randint(1, 9))
        )
        for _ in range(60)
    ]
    actual = collect_by_id(
        remove_repeated_line_runs(make_documents(spark, texts), min_lines)
    )
    assert [
        (actual[n].n_deleted, actual[n].text) for n in range(len(texts))
    ] == brute_force_line_dedup(texts, min_lines)


def test_keeps_first_occurrence_and_reports_maximal_runs(spark):
    texts = ["a\nb\nc", "x\na\n\nb\nc\ny\nb\nc", "c\na", "z\nz\nz"]
    actual = collect_by_id(remove_repeated_line_runs(make_documents(spark, texts)))
    assert [actual[n].text for n in range(4)] == ["a\nb\nc", "x\n\ny", "", "z"]
    assert (actual[1].n_lines, list(map(tuple, actual[1].runs))) == (
        8,
        [(1, 5), (6, 8)],
    )


def test_removes_single_duplicate_line_between_distinct_lines(spark):
    actual = collect_by_id(
        remove_repeated_line_runs(
            make_documents(spark, ["a\nmenu\nb", "c\nmenu\nd\nc", "menu"])
        )
    )
    assert [actual[n].text for n in range(3)] == ["a\nmenu\nb", "c\nd", ""]
    assert list(map(tuple, actual[1].runs)) == [(1, 2), (3, 4)]


def test_downstream_filter_does_not_recompute_split(spark):
    non_empty_df = remove_repeated_line_runs(
        make_documents(spark, ["a\nb", "a\nb"])
    ).filter("text != ''")
    assert list(collect_by_id(non_empty_df)) == [0]
    assert (
        non_empty_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )


def test_query_matches_brute_force(spark, tiny_dir):
    texts = [
        text
        for (text,) in run_corpus_sql(
            "SELECT text FROM documents ORDER BY doc_id", tiny_dir
        )
    ]
    actual = queries.line_dedup(spark, tiny_dir).orderBy("doc_id").collect()
    assert [(row.n_deleted, row.text) for row in actual] == brute_force_line_dedup(
        texts, 1
    )
