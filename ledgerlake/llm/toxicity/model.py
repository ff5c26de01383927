"""Identify significant passages among a text's segments and estimate its toxicity probability."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.toxicity.segments import Lexicon

THRESHOLD = 0.7
# E-value cutoff: a passage is significant when a clean text of the same length is expected to contain
# fewer than this many segments that score at least as high.
MAX_EXPECTED = 0.05


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores (Karlin and Altschul, 1990 and 1993).

    A clean text of n words is expected to contain ``rate * n * exp(-decay * s)`` segments scoring at least s, so its
    maximum score follows a Gumbel distribution. This makes scores comparable between short and long texts.
    """

    rate: float
    decay: float

    def passages(self, scan: Column) -> Column:
        """Return the significant segments of a scan, each with its ``surprise`` (negative log E-value)."""

        def add_surprise(segment: Column) -> Column:
            return segment.withField(
                "surprise",
                segment.log_odds * self.decay - F.log(scan.words * self.rate),
            )

        return F.filter(
            F.transform(scan.segments, add_surprise),
            lambda segment: F.exp(-segment.surprise) < MAX_EXPECTED,
        )

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the total ``surprise`` of all significant passages, or 0 if there are none."""
        return F.log1p(
            F.aggregate(
                self.passages(scan),
                F.lit(0.0),
                lambda acc, passage: acc + passage.surprise,
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def probability(self, scan: Column) -> Column:
        """Return the probability that the scanned text is toxic."""
        return 1 / (1 + F.exp(-self.intercept - self.law.evidence(scan) * self.slope))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 at or above the threshold) and ``passages``.

    Texts of any length are scanned in full, in one pass without a shuffle. A null or empty text has no passages and gets
    the same score as any other text without passages. Scores depend only on the text, so duplicate rows and null ids are
    scored normally. Other columns are ignored, and empty input returns no rows.
    """
    scanned = docs.select("doc_id", model.lexicon.scan("text").alias("scan"))
    scored = scanned.withColumn("score", model.probability(F.col("scan")))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        "score",
        predicted,
        model.law.passages(F.col("scan")).alias("passages"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, preserving all columns."""
    scanned = docs.select(
        F.struct("*").alias("row"), model.lexicon.scan("text").alias("scan")
    )
    return scanned.filter(model.probability(F.col("scan")) < threshold).select("row.*")
