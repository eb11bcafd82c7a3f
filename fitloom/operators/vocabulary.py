"""Build a vocabulary of the most frequent terms and encode documents as term count vectors."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, inline

from fitloom.functions.literals import array_literal
from fitloom.functions.vectors import sparse_entries, vector_sum
from fitloom.operators.ordered import top_n
from fitloom.operators.terms import MIN_DOCUMENT_FREQUENCY, term_counts

VOCABULARY_SIZE = 5_000


def build_vocabulary_table(
    documents_df: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return the counts of the ``size`` most frequent terms, with a zero-based ``term_index``.

    Ties are broken by ascending term. ``CountVectorizer`` breaks them non-deterministically, so its
    vocabulary, and every model built on it, can differ between runs.
    """
    candidates_df = term_counts(documents_df).filter(col("holders") >= min_doc_freq)
    return top_n(
        candidates_df, [desc("occurrences"), asc("term")], size, "term_index", first=0
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order and their document frequencies. Applying the vocabulary needs no shuffle."""

    terms: list[str]
    holders: list[int]

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        size: int = VOCABULARY_SIZE,
        min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
    ) -> "Vocabulary":
        vocabulary_df = build_vocabulary_table(documents_df, size, min_doc_freq)
        entries = sorted(
            vocabulary_df.select("term_index", "term", "holders").collect()
        )
        return cls(
            [entry.term for entry in entries], [entry.holders for entry in entries]
        )

    def idf(self, document_count: int) -> list[float]:
        """Return each term's inverse document frequency, given the number of training documents."""
        return [
            math.log((document_count + 1) / (doc_freq + 1)) for doc_freq in self.holders
        ]

    def transform(self, documents_df: DataFrame) -> DataFrame:
        """Add ``features``, a sparse count vector of the ``terms`` column."""
        return self._vectorizer.transform(documents_df)

    def known_terms(self) -> Column:
        """Return an expression counting the in-vocabulary term occurrences in each transformed row."""
        return vector_sum(col("features"))

    def counts(self, documents_df: DataFrame, key: str) -> DataFrame:
        """Return the key, ``term``, ``term_index`` and count ``n`` for each vocabulary term in each document."""
        entries_df = self.transform(documents_df).select(
            key, inline(sparse_entries(col("features")))
        )
        term = array_literal(self.terms, "string")[col("index")]
        return entries_df.select(key, term, "index", col("value").cast("bigint")).toDF(
            key, "term", "term_index", "n"
        )

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        # Vectors need at least one dimension, so an empty vocabulary uses a placeholder term whose count is always 0.
        return CountVectorizerModel.from_vocabulary(
            self.terms or [""], inputCol="terms", outputCol="features"
        )
