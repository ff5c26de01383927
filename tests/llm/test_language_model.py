import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.language_model import score_texts
from tests.llm.corpus import documents
from tests.support import rows


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    """Pure-Python reference implementation of the interpolated Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(gram for text in texts for gram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(gram[1:] for gram in self.counts[size + 1])
        self.totals = Counter()
        self.followers = Counter()
        self.discounts = {}
        for size, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            self.discounts[size] = (count_of_counts[1] + 1) / (
                count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
            )
            for gram, count in counts.items():
                self.totals[gram[:-1]] += count
                self.followers[gram[:-1]] += 1

    def grams(self, text):
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)), strict=False)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.counts[1]) + 1)
        history = gram[:-1]
        discount = self.discounts[len(gram)]
        lower_order_prob = self.probability(gram[1:])
        if not self.totals[history]:
            return lower_order_prob
        discounted_count = max(self.counts[len(gram)][gram] - discount, 0)
        return (
            discounted_count + discount * self.followers[history] * lower_order_prob
        ) / self.totals[history]

    def score(self, text):
        return sum(math.log10(self.probability(gram)) for gram in self.grams(text))


def generate_markov_text(seed, length):
    """Generate text from a Markov chain with three transitions per state and occasional rare words."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(length):
        state = (state * 7 + rng.choice([1, 2, 5])) % 41
        words.append(
            f"W{state}" if rng.random() < 0.98 else f"rare{rng.randrange(999)}"
        )
    return " ".join(words)


TEXTS = [(n, generate_markov_text(n, n * 3)) for n in range(60)]
TEXTS += [
    (61, None),
    (62, " \t\n"),
    (63, "É é\x0bE e"),
    (64, generate_markov_text(64, 20_000)),
]
TEXTS += [(65, None), (70, "never seen"), TEXTS[7], (None, "w1 w8")]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_kneser_ney(spark, order):
    train_texts = [text for doc_id, text in TEXTS if doc_id is not None and doc_id % 5]
    model = ReferenceKneserNey(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    scored_rows = score_texts(
        documents(spark, TEXTS), F.col("doc_id") % 5 != 0, order, block_bytes=4000
    ).collect()
    assert len(scored_rows) == len(TEXTS)
    for row in scored_rows:
        text = dict(TEXTS)[row.doc_id]
        token_counts = [counts[token] for token in tokenize(text)]
        assert row.held_out == (row.doc_id is None or row.doc_id % 5 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        unigram_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, model.score(text))
        )
    held_out = [row for row in scored_rows if row.held_out]
    assert order == 1 or sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey([text for _, text in TEXTS[:20]], 3)
    for history in [("start", "start"), (b"w1", b"w8"), (b"unseen", b"w2")]:
        unigrams = [*model.counts[1], ("unknown",)]
        assert sum(
            model.probability(history + unigram) for unigram in unigrams
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_texts(documents(spark, [(1, "a b")]), F.lit(False))
    assert rows(scored_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert rows(score_texts(documents(spark, []), F.lit(True))) == []
