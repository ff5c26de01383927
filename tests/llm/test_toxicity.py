import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from ledgerlake.llm.toxicity.segments import maximal_segments
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import documents, generate_text, replace_word
from tests.support import auc, collect_as_dict, sort_rows, rows

# Synthetic placeholders for abusive words.
INSULTS = ["xyzzor", "qwoplak", "jjarnix", "crrubo"]


def generate_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    text = generate_text(seed, num_words)
    for position in rng.sample(range(num_words), 4):
        text = replace_word(text, position, rng.choice(INSULTS))
    return text


def labels(spark, label_rows):
    return create_local_df(spark, label_rows, "doc_id long, toxic int")


def reference_maximal_segments(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    before = reference_maximal_segments(scores[:start], offset)
    after = reference_maximal_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end), *after]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(np.array(scores, float))
    assert [
        (segment.start, segment.end) for segment in segments
    ] == reference_maximal_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 80))
        for n in range(400)
    ]
    texts += [
        (1000 + 8 * n, replace_word(generate_toxic_text("copied", 300), n, "edit"))
        for n in range(40)
    ]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in texts]
    texts += [(-1, None), (None, "no id"), texts[0]]
    label_rows += [(-1, 0), (None, 1), (3, None), (0, 0)]
    return train_toxicity(documents(spark, texts), labels(spark, label_rows))


def test_classifies_held_out_documents(spark, model):
    docs = documents(
        spark,
        [
            (n, generate_toxic_text(n) if n % 2 else generate_text(n, 80))
            for n in range(5000, 5200)
        ],
    )
    scored = score_toxicity(docs, model).collect()
    assert auc((row.doc_id % 2 == 1, row.score) for row in scored) > 0.99
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= 198


def test_finds_all_toxic_passages_in_long_document(spark, model):
    toxic_passages = ["Xyzzor, you QWOPLAK", "jjarnixes and crrubo"]
    text = f"{generate_text(1, 30_000)} {toxic_passages[0]}! {generate_text(2, 60_000)} {toxic_passages[1]}"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [
        text.encode()[passage.start_byte : passage.end_byte].decode()
        for passage in row.passages
    ] == toxic_passages
    assert row.predicted == 1


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark, model):
    assert collect_as_dict(
        score_toxicity(documents(spark, [(1, generate_text("copied", 300))]), model),
        "doc_id",
        "predicted",
    ) == {1: 0}


def test_handles_null_empty_and_duplicate_input(spark, model):
    benign_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "hello"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = documents(
        spark,
        [*benign_rows, (None, generate_toxic_text(1)), (5, generate_toxic_text(2))],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "text") == sort_rows(benign_rows)
    assert all(
        0 <= score <= 1 for (score,) in rows(score_toxicity(docs, model), "score")
    )
    assert rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(("verdicts", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(
    spark, verdicts, score
):
    docs = documents(spark, [(1, "one"), (2, generate_toxic_text(0))])
    scores = collect_as_dict(
        score_toxicity(docs, train_toxicity(docs, labels(spark, verdicts))),
        "doc_id",
        "score",
    )
    assert scores == pytest.approx({1: score, 2: score})
