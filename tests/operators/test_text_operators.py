import math

import pytest
from pyspark import TaskContext

from ledgerlake.operators.text_retrieval import search_texts, summarize_and_answer
from ledgerlake.operators.text_scoring import (
    batch_score,
    classify_text,
    generate_columns,
    text_sentiment,
)
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, rows

# The comments and error messages below are synthetic test data.


def texts(spark, *values):
    return create_local_df(spark, enumerate(values), "id int, text string")


def test_sentiment_averages_weights_of_whole_word_matches_including_repeats(spark):
    scored_df = text_sentiment(
        texts(spark, "GREAT, great... but cold", "greatest", ""),
        "text",
        {"Great": 1, "cold": -0.5},
    )
    assert rows(scored_df, "id", "matched_words", "sentiment") == [
        (0, 3, 0.5),
        (1, 0, 0.0),
        (2, 0, 0.0),
    ]


def test_classify_picks_label_with_most_hits_and_breaks_ties_alphabetically(spark):
    errors_df = texts(spark, "Timeout: null deadline", "timeout on NULL", "nullable")
    labelled_df = classify_text(
        errors_df, "text", {"slow": ["timeout", "deadline"], "gap": ["null"]}
    )
    assert rows(labelled_df, "id", "label", "hits") == [
        (0, "slow", 2),
        (1, "gap", 1),
        (2, "unknown", 0),
    ]


def test_batch_score_calls_model_once_per_distinct_text_and_isolates_errors(
    any_size, spark
):
    call_count = spark.sparkContext.accumulator(0)

    def uppercase_model(text):
        call_count.add(1)
        if text == "bad":
            raise ValueError("cannot")
        return text.upper()

    scored_df = batch_score(
        texts(spark, *["é "] * 5, "bad", "", None), "text", uppercase_model
    )
    expected = [
        *[(row_id, "É ", None) for row_id in range(5)],
        (5, None, "cannot"),
        (6, "", None),
        (7, None, None),
    ]
    assert rows(scored_df, "id", "result", "error") == expected
    assert scored_df.count() == 8
    assert call_count.value == 3


def test_batch_score_uses_default_parallelism_for_small_inputs(any_size, spark):
    scored_df = batch_score(
        texts(spark, *map(str, range(60))),
        "text",
        lambda _: TaskContext.get().partitionId(),
        "int",
    )
    assert len(set(rows(scored_df, "result"))) == spark.sparkContext.defaultParallelism


def test_generate_columns_adds_result_and_error_columns_per_prompt(spark):
    def stub_model(prompt):
        instruction, text = prompt.split("\n\n")
        return {"shout": text.upper()}[instruction]

    generated_df = generate_columns(
        texts(spark, "hi"), "text", {"loud": "shout", "quiet": "whisper"}, stub_model
    )
    assert rows(generated_df, "loud", "loud_error", "quiet", "quiet_error") == [
        ("HI", None, None, "'whisper'")
    ]


def test_search_without_query_expansion_matches_cosine_similarity(spark):
    corpus = [
        "cold soup",
        "cold cold rice late",
        "late rider",
        "lovely rice",
        "soup spilled badly",
    ]
    terms_by_text = {text: set(text.split()) for text in corpus}
    idf = {
        term: math.log1p(
            len(corpus) / sum(term in doc_terms for doc_terms in terms_by_text.values())
        )
        for term in set().union(*terms_by_text.values())
    }

    def squared_norm(terms):
        return sum(idf[term] ** 2 for term in terms)

    query_terms = {"cold", "late"}
    expected = {
        text: squared_norm(doc_terms & query_terms)
        / math.sqrt(squared_norm(doc_terms) * squared_norm(query_terms))
        for text, doc_terms in terms_by_text.items()
        if doc_terms & query_terms
    }
    results_df = search_texts(
        texts(spark, *corpus, "cold soup", None),
        "text",
        "It was cold and late",
        expansion=0,
    )
    assert dict(rows(results_df, "text", "similarity")) == pytest.approx(expected)
    assert results_df.filter("text = 'cold soup'").select("id").distinct().count() == 2


def test_query_expansion_finds_related_text_without_shared_terms(spark):
    related = [f"late delayed {dish}" for dish in ("soup", "rice", "curry")]
    unrelated = [
        f"tasty {dish}" for dish in ("soup", "rice", "curry", "bread", "tea")
    ] + ["", "😀"]
    ranks = collect_as_dict(
        search_texts(
            texts(spark, *related, *unrelated, "delayed again"), "text", "late"
        ),
        "text",
        "place",
    )
    assert ranks["delayed again"] == len(related) + 1
    assert "tasty tea" not in ranks


def test_search_treats_negated_word_as_distinct_term(spark):
    results_df = search_texts(texts(spark, "fresh bread", "not fresh"), "text", "fresh")
    assert rows(results_df, "text") == [("fresh bread",)]


def test_summaries_and_answers_are_extracted_from_full_text(spark):
    long_text = "Hm. " * 2000 + "The rider was 2.5 hours late! Cold food"
    comments_df = texts(
        spark, long_text, "Cold food\nOdd box", "cold food", "...", None
    )
    extracts_df = summarize_and_answer(comments_df, "text", "Was the rider late?")
    assert rows(extracts_df, "id", "summary", "answer") == [
        (0, "Cold food", "The rider was 2.5 hours late"),
        (1, "Cold food", None),
        (2, "cold food", None),
        (3, None, None),
        (4, None, None),
    ]
