"""Score a text column with a lexicon, per-label keywords or a user-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerlake.functions.text import ascii_words
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.sizing import fits_broadcast, get_shuffle_partitions


def text_sentiment(
    df: DataFrame, column: str, lexicon: Mapping[str, float]
) -> DataFrame:
    """Add the ``matched_words`` count and ``sentiment``, their mean weight (0 if none match). Requires no shuffle."""
    weights = {word.lower(): float(weight) for word, weight in lexicon.items()}
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit(list(weights.values())).cast("array<double>"),
    )
    matched = F.filter(ascii_words(column), lambda word: word.isin(list(weights)))
    total = F.aggregate(
        "_matched", F.lit(0.0), lambda acc, word: acc + weight_map[word]
    )
    scores = {
        "matched_words": F.array_size("_matched").cast("long"),
        "sentiment": F.coalesce(
            F.try_divide(total, F.array_size("_matched")), F.lit(0.0)
        ),
    }
    return df.withColumn("_matched", matched).withColumns(scores).drop("_matched")


def classify_text(
    df: DataFrame,
    column: str,
    keywords: Mapping[str, Collection[str]],
    default_label: str = "unknown",
) -> DataFrame:
    """Add the ``label`` with the most keyword matches and its match count (``hits``). Ties break alphabetically."""

    def count_hits(terms: Collection[str]) -> Column:
        return F.array_size(
            F.filter(
                "_words", lambda word: word.isin([keyword.lower() for keyword in terms])
            )
        )

    ranked = [
        F.struct((-count_hits(v)).alias("rank"), F.lit(k).alias("label"))
        for k, v in keywords.items()
    ]
    max_hits = -F.col("_best.rank")
    return (
        df.withColumn("_words", ascii_words(column))
        .withColumn("_best", F.array_min(F.array(*ranked)))
        .withColumn(
            "label", F.when(max_hits > 0, F.col("_best.label")).otherwise(default_label)
        )
        .withColumn("hits", F.coalesce(max_hits, F.lit(0)).cast("long"))
        .drop("_words", "_best")
    )


def batch_score(
    df: DataFrame,
    column: str,
    model: Callable[[str], object],
    result_type: str = "string",
) -> DataFrame:
    """Run the model on each non-null text and add its ``result``, or the ``error`` it raised.

    Output that does not match ``result_type`` is also recorded as an error for that text.

    Inference is assumed to dominate the cost. The model runs once per distinct text, distributed across all
    cores, and its results are materialized before they are joined back, so later actions do not rerun it.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def try_score(text: str) -> tuple[pa.Scalar | None, str | None]:
            try:
                return pa.scalar(model(text), arrow_type), None
            except Exception as error:
                return None, str(error) or type(error).__name__

        for batch in batches:
            outcomes = [try_score(text) for text in batch.column(0).to_pylist()]
            results = pa.array([result for result, _ in outcomes], arrow_type)
            errors = pa.array([error for _, error in outcomes], batch.column(0).type)
            yield batch.append_column("result", results).append_column("error", errors)

    texts = df.select(column).where(F.col(column).isNotNull()).distinct()
    # Repartition explicitly: AQE sizes partitions by bytes, which does not reflect inference time.
    spark = df.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if fits_broadcast(df)
        else get_shuffle_partitions(spark)
    )
    partitioned = texts.repartition(num_partitions)
    scored = materialize(
        partitioned.mapInArrow(
            score_batches, f"`{column}` string, result {result_type}, error string"
        )
    )
    return lookup_join(df, scored, [column])


def generate_columns(
    df: DataFrame, column: str, prompts: Mapping[str, str], model: Callable[[str], str]
) -> DataFrame:
    """Call a language model with each prompt and text, adding a response column and ``<name>_error`` per prompt."""

    def bind_prompt(prompt: str) -> Callable[[str], str]:
        return lambda text: model(f"{prompt}\n\n{text}")

    for name, prompt in prompts.items():
        responses = batch_score(df, column, bind_prompt(prompt))
        df = responses.withColumnsRenamed({"result": name, "error": f"{name}_error"})
    return df
