"""Test that language identification falls back to weaker signals when stronger ones are missing. All pages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetpace.llm import language_id, queries
from fleetpace.llm.language_id import TextModel, identify_languages, train_text_model
from tests.builders import make_df
from tests.llm.corpora import collect_by_id, generate_text, run_corpus_sql

ALPHABETS = {"de": "abcdäöü", "en": "efghijk", "fr": "lmnopéç"}
PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_html_page(text_lang=None, declared_lang=None, num_words=20):
    text = (
        generate_text(random.Random(num_words), num_words, ALPHABETS[text_lang])
        if text_lang
        else "12:30"
    )
    hidden_text = generate_text(random.Random(0), 50, ALPHABETS["de"])
    lang_attr = f" lang='{declared_lang}'" if declared_lang else ""
    return f'<html{lang_attr}><script>var p = "</p> {hidden_text}"</script><!-- {hidden_text} --><p title="{hidden_text}">{text}&nbsp;'


CASES = {
    "text beats markup and host": (
        "https://fr.mixed.example/1",
        make_html_page("de", "fr"),
        "de",
    ),
    "markup beats the host": (
        "https://small.example/",
        make_html_page(None, "DE-at"),
        "de",
    ),
    "meta declaration": (
        None,
        '<meta http-equiv="Content-Language" content="fr">',
        "fr",
    ),
    "its attributes in the other order": (
        None,
        '<meta content="de" http-equiv="Content-Language">',
        "de",
    ),
    "a huge tag before it": (
        None,
        f"<meta {'content-language ' * 100_000}><meta content-language content=fr>",
        "fr",
    ),
    "the host beats its domain": (
        "http://user@FR.mixed.example.:80/?a=b.de",
        make_html_page(),
        "fr",
    ),
    "the domain speaks for a new host": ("new.shop.co.uk/x", make_html_page(), "de"),
    "a home suffix speaks for a new domain": (
        "https://unseen.fr",
        make_html_page(),
        "fr",
    ),
    "a suffix is learned from its pages": ("https://unseen.zz", None, "de"),
    "an unreliable declaration is reinterpreted": (
        "https://other.example",
        make_html_page(None, "xx"),
        "fr",
    ),
    "without evidence the commonest language wins": ("not an address", "", "en"),
}


@pytest.fixture(scope="module")
def identified(spark):
    rng = random.Random(1)
    docs = [
        (i, generate_text(rng, 3000, alphabet), lang)
        for i, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    docs += [(8, "abcd", None), (9, None, "en")]
    model = train_text_model(
        make_df(spark, docs, "doc_id bigint, text string, lang string")
    )
    host_specs = [
        ("www.mixed.example", "en", "en", 120),
        ("fr.mixed.example", "fr", "fr", 12),
    ]
    host_specs += [
        ("www.shop.co.uk", "de", "de", 12),
        ("a.zz", "de", "de", 12),
        ("b.example", "fr", "xx", 30),
    ]
    host_specs += [("small.example", "en", "en", 1)]
    pages = [case[:2] for case in CASES.values()]
    pages += [
        (f"https://{host}/{i}", make_html_page(*langs, 20 + i))
        for host, *langs, num_pages in host_specs
        for i in range(num_pages)
    ]
    return collect_by_id(
        identify_languages(
            make_df(spark, [(i, *row) for i, row in enumerate(pages)], PAGES_SCHEMA),
            model,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_strongest_available_signal_determines_language(identified, case):
    prediction = identified[list(CASES).index(case)]
    assert prediction.lang == CASES[case][2] and 1 / 3 < prediction.confidence <= 1


def test_output_includes_each_signal(identified):
    assert identified[0][1:] == (
        "de",
        pytest.approx(1),
        "de",
        "fr",
        "fr",
        "fr.mixed.example",
    )


@pytest.mark.parametrize("section_bytes", [1, 2, 7])
def test_likelihoods_are_independent_of_chunk_size(monkeypatch, section_bytes):
    model = TextModel(("de", "en"), -np.random.default_rng(0).random((2, 1 << 16)))
    texts = pa.array(["", "a", "Grüße aus Köln", "", "12:30", "one more text"])
    expected = model.shares(texts)
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", section_bytes)
    assert model.shares(texts) == pytest.approx(expected) and expected.sum(
        axis=1
    ) == pytest.approx([0, 1, 1, 0, 0, 1])


def test_meets_target_accuracy_with_and_without_lang_attribute(spark, sample_dir):
    expected_langs = dict(
        run_corpus_sql("SELECT page_id, split_part(url, '/', 4) FROM pages", sample_dir)
    )
    pages, docs = (
        queries.read_table(spark, sample_dir, name) for name in ("pages", "documents")
    )
    pages_without_lang = pages.withColumn(
        "html", F.expr("replace(html, ' lang=', ' x=')")
    )
    text_and_host_result = identify_languages(
        pages_without_lang, train_text_model(docs.filter("doc_id >= 500"))
    )
    for result, min_accuracy in [
        (queries.language_id(spark, sample_dir), 0.99),
        (text_and_host_result, 0.97),
    ]:
        predictions = collect_by_id(result)
        assert sum(
            predictions[page_id].lang == lang
            for page_id, lang in expected_langs.items()
        ) >= min_accuracy * len(expected_langs)
