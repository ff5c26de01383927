"""Search, extractive summarization and question answering for a text column, based on corpus statistics.

No trained model is required, and the vocabulary stays in a DataFrame regardless of its size. For generative
rather than extractive output, pass a model to ``text_scoring.batch_score``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column
from ledgerlake.operators.joins import lookup_join
from ledgerlake.operators.ranking import top_k
from ledgerlake.operators.text_scoring import batch_score
from ledgerlake.sources.scratch import materialize

# Common English words that carry no topical information.
STOP_WORDS = """a all an and are as at be been but by came come could did do for from get got had has have how i in is
    it me my of on or our so that the then there they this to too us very was we were what when where which who why
    will with""".split()
NEGATIONS = "not|no|never"
# Clause delimiters: line breaks, dashes, parentheses, "but" and punctuation, except inside a number.
CLAUSE_BREAK = r"(?:[!?;()\r\n—]|[.,:](?!\d)|\s[-–]\s|(?i:\bbut\b))++"
# Matches the options in a question such as "Was it late, early or on time?".
ALTERNATIVES = r"((?:\p{L}+, )*\p{L}+,? or .*)"
# Smoothing pseudo-count of documents at the base rate, so that rare words do not appear related to the query.
PRIOR_TEXTS = 5

# Maps each canonical word to its synonyms.
Synonyms = Mapping[str, Sequence[str]]


def content_words(text: ColumnOrName, synonyms: Synonyms | None = None) -> Column:
    """Tokenize text in any script into distinct lowercase words, excluding stop words.

    Synonyms are normalized to their canonical word. A negation such as "not fresh" is one token, distinct from "fresh".
    """
    normalized = F.regexp_replace(
        F.lower(as_column(text)), rf"\b(?:{NEGATIONS}) ++", "not_"
    )
    tokens = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{M}_]+"), 0)
    if synonyms:
        base_mapping = {
            word: canonical
            for canonical, variants in synonyms.items()
            for word in variants
        }
        mapping = base_mapping | {
            f"not_{word}": f"not_{canonical}"
            for word, canonical in base_mapping.items()
        }
        synonym_map = F.from_json(F.lit(json.dumps(mapping)), "map<string, string>")
        tokens = F.transform(tokens, lambda word: F.coalesce(synonym_map[word], word))
    return F.array_except(tokens, F.lit(STOP_WORDS))


def search_texts(
    df: DataFrame,
    column: str,
    query: str,
    k: int = 10,
    expansion: float = 0.5,
    synonyms: Synonyms | None = None,
) -> DataFrame:
    """Return the top k rows most similar to the query, with their rank (``place``) and cosine ``similarity``.

    Texts are represented as IDF vectors after synonym normalization. The query is expanded by relevance feedback:
    words that co-occur with the query terms more often than chance are added, at up to ``expansion`` times their
    full weight. A text can therefore match without containing any query term. Each distinct token set is scored
    once, and ties are broken by the input columns.
    """
    tokens = F.sort_array(content_words(column, synonyms))
    tokenized = df.filter(F.col(column).isNotNull()).withColumn("_words", tokens)
    tokenized = materialize(
        tokenized.withColumn("_text", F.md5(F.array_join("_words", " ")))
    )
    docs = tokenized.select("_text", "_words").distinct()
    vocabulary = materialize(
        _word_weights(docs, content_words(F.lit(query), synonyms), expansion)
    )
    query_norm = vocabulary.agg(F.sqrt(F.sum(F.pow("wanted", 2)))).scalar()
    projection = F.sum(F.col("idf") * F.col("wanted")) / F.sqrt(F.sum(F.pow("idf", 2)))
    scores = (
        lookup_join(
            docs.select("_text", F.explode("_words").alias("word")),
            vocabulary,
            ["word"],
            "inner",
        )
        .groupBy("_text")
        .agg(projection.alias("projection"))
        .filter(F.col("projection") > 0)
        .select(
            "_text", F.round(F.col("projection") / query_norm, 9).alias("similarity")
        )
    )
    return _top_k_by_similarity(
        lookup_join(tokenized, scores, ["_text"], "inner"), df.columns, k
    )


def search_by_embedding(
    df: DataFrame,
    column: str,
    query: str,
    embed: Callable[[str], Sequence[float]],
    k: int = 10,
) -> DataFrame:
    """Like ``search_texts``, but rank by cosine similarity of embeddings. Texts that ``embed`` fails on are skipped."""
    query_vector = np.asarray(embed(query), float)

    def cosine_similarity(text: str) -> float | None:
        vector = np.asarray(embed(text), float)
        norm_product = np.linalg.norm(vector) * np.linalg.norm(query_vector)
        return float(vector @ query_vector / norm_product) if norm_product > 0 else None

    scored = batch_score(df, column, cosine_similarity, "double").withColumnRenamed(
        "result", "similarity"
    )
    return _top_k_by_similarity(scored.dropna(subset="similarity"), df.columns, k)


def summarize_and_answer(
    df: DataFrame, column: str, question: str, synonyms: Synonyms | None = None
) -> DataFrame:
    """Add a ``summary`` of each text and its ``answer`` to the question, both clauses extracted from the text.

    The summary is the clause whose words have the highest mean document frequency (based on SumBasic; Nenkova and
    Vanderwende, 2005). A clause is a candidate answer if it mentions one of the question's options or, for a question
    without options, contains more than half of its terms. The answer is the candidate with the largest term overlap
    with the question, or null if there is none. Ties go to the earlier clause.
    """
    clauses = materialize(
        df.select(column)
        .distinct()
        .select(
            F.md5(column).alias("_text"),
            F.posexplode(F.split(column, CLAUSE_BREAK)).alias("position", "clause"),
        )
        .withColumns(
            {"clause": F.trim("clause"), "words": content_words("clause", synonyms)}
        )
        .filter(F.col("clause") != "")
    )
    postings = clauses.select("_text", "position", F.explode("words").alias("word"))
    doc_frequencies = postings.groupBy("word").agg(
        F.count_distinct("_text").alias("texts")
    )
    salience = (
        lookup_join(postings, doc_frequencies, ["word"], "inner")
        .groupBy("_text", "position")
        .agg(F.avg("texts").alias("salience"))
    )
    terms = content_words(F.lit(question), synonyms)
    options = content_words(
        F.regexp_extract(F.lit(question), ALTERNATIVES, 1), synonyms
    )
    overlap = F.size(F.array_intersect("words", terms))
    is_answer = F.when(
        F.size(options) > 0, F.arrays_overlap("words", options)
    ).otherwise(2 * overlap > F.size(terms))
    tiebreaker = -F.col("position")
    extracts = (
        clauses.join(salience, ["_text", "position"], "left")
        .groupBy("_text")
        .agg(
            F.max_by("clause", F.struct("salience", tiebreaker)).alias("summary"),
            F.max_by("clause", F.when(is_answer, F.struct(overlap, tiebreaker))).alias(
                "answer"
            ),
        )
    )
    return lookup_join(df.withColumn("_text", F.md5(column)), extracts, ["_text"]).drop(
        "_text"
    )


def _top_k_by_similarity(
    scored: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    return top_k(
        scored.select(*columns, "similarity"),
        k,
        F.desc("similarity"),
        *map(F.asc_nulls_last, columns),
    )


def _word_weights(docs: DataFrame, query_terms: Column, expansion: float) -> DataFrame:
    """Return each ``word`` with its ``idf`` and its weight in the expanded query (``wanted``)."""
    on_topic = F.arrays_overlap("_words", query_terms)
    corpus = docs.agg(
        F.struct(
            F.count("*").alias("texts"),
            F.avg(on_topic.cast("int")).alias("topic_share"),
        )
    ).scalar()
    idf = F.log1p(F.col("corpus.texts") / F.col("texts"))
    excess_count = F.col("on_topic") - F.col("texts") * F.col("corpus.topic_share")
    lift = F.greatest(excess_count / (F.col("texts") + PRIOR_TEXTS), F.lit(0.0))
    relevance = F.when(F.array_contains(query_terms, F.col("word")), 1.0).otherwise(
        lift * lift * expansion
    )
    return (
        docs.select(on_topic.alias("on_topic"), F.explode("_words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("texts"), F.count_if("on_topic").alias("on_topic"))
        .withColumn("corpus", corpus)
        .select("word", idf.alias("idf"), (idf * relevance).alias("wanted"))
    )
