import math
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm.mixing import golden_stride, mix_sources
from ledgerlake.llm.recipe import source_weights
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_as_dict, sort_rows, rows

DOC_SIZES = [(n, "hot", 5 + n % 11) for n in range(200)] + [
    (300, "tiny", 10),
    (301, "small", 60),
    (302, "small", 140),
]
DOC_SIZES += [(400 + n, None, 20) for n in range(30)]
SOURCE_WEIGHTS = [("hot", 1.0), ("tiny", 3.0), ("small", 1.0), (None, 2.0)]


def make_documents_df(spark, doc_sizes):
    texts = [
        (doc_id, source, None if size is None else " \n".join(["word"] * size))
        for doc_id, source, size in doc_sizes
    ]
    return add_conflicting_columns(
        create_local_df(spark, texts, "doc_id long, source string, text string")
    )


def make_weights_df(spark, weights):
    return create_local_df(spark, weights, "source string, weight double")


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(
        make_documents_df(spark, DOC_SIZES),
        make_weights_df(spark, SOURCE_WEIGHTS),
        block_words=8,
    )


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(mixture):
    usage = mixture.usage().collect()
    remaining_budget = sum(size for *_, size in DOC_SIZES) - 30 - 600
    targets = {row.source: row.target for row in usage}
    assert targets == pytest.approx(
        {
            "tiny": 30,
            "small": 600,
            "hot": remaining_budget / 3,
            None: 2 * remaining_budget / 3,
        }
    )
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == round(target)
    for row in usage:
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


def test_schedule_uses_fixed_size_blocks_and_keeps_source_ratios_in_every_prefix(
    mixture,
):
    blocks = defaultdict(list)
    for row in mixture.schedule.collect():
        blocks[row.slot, row.source] += range(row.offset, row.offset + row.words)
    assert sorted(slot for slot, _ in blocks) == list(range(len(blocks)))
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert (
        max(
            Counter(
                source for (_, source), offsets in blocks.items() if len(offsets) != 8
            ).values()
        )
        == 1
    )

    source_order = [source for _, source in sorted(blocks)]
    for source, total in Counter(source_order).items():
        assert (
            max(
                abs(source_order[:end].count(source) - end * total / len(source_order))
                for end in range(len(source_order))
            )
            < 3
        )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mixture, as_if_huge
):
    docs_df = make_documents_df(spark, DOC_SIZES[::-1]).repartition(5)
    weights_df = make_weights_df(spark, SOURCE_WEIGHTS)
    repartitioned_mixture = mix_sources(docs_df, weights_df, block_words=8)
    assert rows(repartitioned_mixture.schedule.drop("row_id")) == rows(
        mixture.schedule.drop("row_id")
    )
    assert rows(mix_sources(docs_df, weights_df, seed=1).usage()) != rows(
        mixture.usage()
    )


def test_handles_edge_case_rows(spark):
    doc_sizes = [
        (1, "a", None),
        (2, "a", 0),
        (3, "a", 50_000),
        *[(4, "a", 2)] * 2,
        (None, "a", 1),
    ]
    doc_sizes += [(5, "b", 9), (6, "c", 0)]
    weights_df = make_weights_df(
        spark, [("a", 1.0), ("a", 2.0), ("b", None), ("c", 1.0), ("absent", 5.0)]
    )
    usage_df = mix_sources(
        make_documents_df(spark, doc_sizes), weights_df, budget_share=10
    ).usage()
    expected = [
        (doc_id, 3 * (size or 0) * (source == "a"))
        for doc_id, source, size in doc_sizes
    ]
    assert rows(usage_df, "doc_id", "taken") == sort_rows(expected)


def test_empty_input_returns_empty_plan(spark):
    assert (
        rows(
            mix_sources(
                make_documents_df(spark, []), make_weights_df(spark, SOURCE_WEIGHTS)
            ).usage()
        )
        == []
    )


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_df(
        spark, [(1, source, 1) for source in (None, "é", "b", "B", "", "b")]
    )
    assert collect_as_dict(source_weights(docs_df), "source", "weight") == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


@pytest.mark.parametrize("slots", [1, 2, 6, 144, 30_030, 10**13])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_stride(slots), slots) == 1
