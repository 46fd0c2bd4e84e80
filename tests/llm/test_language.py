"""Tests for language identification on two synthetic languages sharing one word, and on sample data."""

import pytest
from pyspark.sql import functions as F

from casewright.llm import language, queries
from casewright.llm.tables import read_table
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)

SYLLABLES = {"de": "ach ung sch ein keit", "fr": "eau oi que ré ment"}
SHARED_SYLLABLES = "taxi"
PAGES_SCHEMA = "key int, text string, url string, declared string"


def generate_text(lang, seed=0, count=40):
    return " ".join(generate_words(seed, count, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, f"{generate_text(lang, count=900)[:5000]}{f' {SHARED_SYLLABLES}' * 50}")
        for lang in SYLLABLES
    ]
    rows += [(None, "unlabelled"), ("DE-at", None)]
    return language.train_language_model(table(spark, rows, "lang string, text string"))


def test_metadata_signals_determine_language_of_short_texts_only(spark, model):
    cases = [
        (SHARED_SYLLABLES, None, "FR-ca", "fr"),
        (SHARED_SYLLABLES, None, "de", "de"),
        (SHARED_SYLLABLES, "https://new.fr/", None, "fr"),
        (SHARED_SYLLABLES, "HTTP://me@New.AT.:80/x.fr", "tlh", "de"),
        (SHARED_SYLLABLES, "https://french.site.com/", None, "fr"),
        (SHARED_SYLLABLES, "https://german.site.com/", None, "de"),
        (SHARED_SYLLABLES, "https://unseen.site.com/", None, "de"),
        (SHARED_SYLLABLES, "unseen.other.com", None, "fr"),
        (None, "https://french.site.com/", None, "fr"),
        (generate_text("fr"), "https://german.site.com/", "de", "fr"),
        (
            generate_text("de") + " " + generate_text("fr", count=100_000),
            "a.de",
            "de",
            "fr",
        ),
        ("совсем другой язык " * 5, "https://new.fr/", "fr", "und"),
    ]
    hosts = [("german.site.com", "de")] * 60 + [("french.site.com", "fr")] * 20
    hosts += [("www.other.com", "fr")] * 40
    rows = [(key, *case[:3]) for key, case in enumerate(cases)]
    rows += [
        (None, generate_text(lang, seed), host, None)
        for seed, (host, lang) in enumerate(hosts)
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    result = language.identify_languages(
        pages_df, model, ["key"], "text", "url", "declared"
    )
    case_results_df = result.dropna(subset=["key"]).orderBy("key")
    assert collect_rows(case_results_df, "language") == [case[3:] for case in cases]


def test_host_prior_uses_leave_one_out_hierarchical_smoothing(spark, model):
    rows = [
        (1, "de", "a.x.com"),
        (2, "de", "a.x.com"),
        (3, "fr", "b.x.com"),
        (4, "fr", "y.com"),
    ]
    pages_df = table(
        spark,
        [(key, generate_text(lang), url, None) for key, lang, url in rows],
        PAGES_SCHEMA,
    )
    result = language.identify_languages(pages_df, model, ["key"], address="url")
    corpus_prior = (1 + 5 / 3) / (3 + 5)
    domain_prior = (1 + 5 * corpus_prior) / (2 + 5)
    host_prior = (1 + 5 * domain_prior) / (1 + 5)
    assert result.filter("key = 1").first().host_prior == pytest.approx(host_prior)


def test_filter_by_language_handles_edge_cases(spark, model):
    german_rows = [(None, generate_text("de"))] * 2
    rows = [
        *german_rows,
        (1, generate_text("fr")),
        (2, None),
        (3, ""),
        (4, "12 + 3"),
        (5, "漢字" * 50),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "language", "host")
    filtered_df = language.filter_by_language(docs_df, model, wanted=["de"])
    assert_rows_equal(filtered_df, "doc_id text", german_rows)
    assert_conflicting_columns_preserved(filtered_df)
    assert language.filter_by_language(table(spark, []), model).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = language.train_language_model(
        table(spark, [], "lang string, text string")
    )
    result = language.identify_languages(
        table(spark, [(1, "some text")]), empty_model, ["doc_id"]
    )
    assert_rows_equal(result, "language confidence", [("und", 1)])


def test_extracts_declared_language_and_visible_text_from_html(spark):
    expected_by_html = {
        "<HTML class=a xml:lang='PT-br'><script>a</p></script>b&amp;<!-- c -->d": (
            "pt",
            "b d",
        ),
        '<html><meta http-equiv="Content-Language" content="de"><p lang=fr>1 < 2': (
            "de",
            "1 < 2",
        ),
        "<nav>menu</nav>a<style>b": (None, "a"),
        None: (None, ""),
    }
    visible_text = F.trim(
        F.regexp_replace(language.extract_visible_text("html"), " +", " ")
    )
    result = table(spark, zip(expected_by_html), "html string").select(
        language.extract_declared_language("html"), visible_text
    )
    assert collect_rows(result) == list(expected_by_html.values())


def test_text_only_accuracy_on_held_out_documents(spark, sample_data):
    docs_df = read_table(spark, sample_data / "sf0.01", "documents")
    trained_model = language.train_language_model(
        docs_df.filter(~queries.is_held_out())
    )
    result = language.identify_languages(
        docs_df.filter(queries.is_held_out()), trained_model, ["lang"]
    )
    assert result.selectExpr("avg(int(lang = language))").first()[0] > 0.97


def test_sample_page_predictions_match_declared_language(spark, sample_data):
    result = queries.page_languages(spark, sample_data / "sf0.01")
    page_count, accuracy = result.selectExpr(
        "count(*)", "avg(int(language = declared_language))"
    ).first()
    assert page_count == 250 and accuracy > 0.97
