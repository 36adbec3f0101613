"""Document scoring with language models of any size, plus a unigram baseline.

A model splits a text into items and assigns each a log-probability. The log-probabilities of the
most frequent items are broadcast, so most of each text is scored map-side. The remaining rare
items are scored with joins, so the result is exact regardless of model size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from tickwright.llm import arrays
from tickwright.llm.frames import broadcast, count_items, map_texts, most_frequent
from tickwright.session import BROADCAST_ROWS, cut_lineage

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_OF_TEXT = ""


class LanguageModel(Protocol):
    """The model interface required by ``score_documents``."""

    counts: DataFrame
    """The ``count`` of each ``item`` in the training texts."""

    items_of: Callable[[pa.StringArray], pa.ListArray]
    """Splits each text into items. Runs on executors."""

    def with_prices(self, df: DataFrame) -> DataFrame:
        """Add the ``log10`` probability of each row's ``item`` and an ``is_known`` flag."""


def word_tokens(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append ``END_OF_TEXT``."""
    words = arrays.split_words(pc.ascii_lower(texts))
    flat_words = words.flatten()
    lengths = arrays.list_lengths(words)
    indices = np.insert(np.arange(len(flat_words)), np.cumsum(lengths), len(flat_words))
    tokens = pa.concat_arrays([flat_words, pa.array([END_OF_TEXT])]).take(indices)
    return arrays.to_list_array(tokens, lengths + 1)


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with add-one smoothing and one extra entry for out-of-vocabulary words."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    items_of = staticmethod(word_tokens)

    def with_prices(self, df: DataFrame) -> DataFrame:
        count = coalesce("count", lit(0))
        log10 = F.log10((count + 1) / (self.n_tokens + self.n_distinct + 1))
        with_counts = df.join(self.counts, "item", "left")
        return with_counts.withColumns({"log10": log10, "is_known": count > 0}).drop(
            "count"
        )


def fit_unigram(docs: DataFrame) -> UnigramModel:
    """Fit a unigram model by counting the ``word_tokens`` of all rows."""
    counts = cut_lineage(count_items(docs, word_tokens, "string"))
    n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts, n_tokens or 0, n_distinct)


def score_documents(docs: DataFrame, models: Mapping[str, LanguageModel]) -> DataFrame:
    """Return ``doc_id`` and a struct of ``n_items``, ``n_known`` and ``log10`` per model name.

    All models share one pass over the texts, which are not shuffled. Each row is scored
    independently, even if its id is null or duplicated.
    """
    model_lookups = {
        name: (m.items_of, _collect_frequent_log_probs(m)) for name, m in models.items()
    }
    broadcast_lookups = broadcast(docs.sparkSession, model_lookups)

    def score_batch(texts: pa.StringArray) -> pa.StructArray:
        scores = [
            _score_frequent_items(tokenize(texts), log_probs)
            for tokenize, log_probs in broadcast_lookups.value.values()
        ]
        return pa.StructArray.from_arrays(scores, list(broadcast_lookups.value))

    def result_field_ddl(name: str) -> str:
        rare_type = (
            f"array<{models[name].counts.schema['item'].dataType.simpleString()}>"
        )
        return f"`{name}` struct<n_items: long, n_known: long, log10: double, rare: {rare_type}>"

    partial_scores = map_texts(
        score_batch, ", ".join(map(result_field_ddl, models))
    ).alias("settled")
    # Row ids are nondeterministic, so materialize them to give every consumer the same values.
    scored = cut_lineage(
        docs.select(
            "doc_id", partial_scores, monotonically_increasing_id().alias("row")
        )
    )
    joined, score_columns = scored, []
    for i, (name, model) in enumerate(models.items()):
        partial_score, rare_score = col("settled")[name], col(f"rest_{i}")
        rare_items = model.with_prices(
            scored.select("row", explode(partial_score["rare"]).alias("item"))
        )
        sums = struct(
            count_if("is_known").alias("n_known"), F.sum("log10").alias("log10")
        )
        joined = joined.join(
            rare_items.groupBy("row").agg(sums.alias(f"rest_{i}")), "row", "left"
        )
        totals = (
            (partial_score[field] + coalesce(rare_score[field], lit(0))).alias(field)
            for field in ("n_known", "log10")
        )
        score_columns.append(
            struct(partial_score["n_items"].alias("n_items"), *totals).alias(name)
        )
    return joined.select("doc_id", *score_columns)


def _collect_frequent_log_probs(model: LanguageModel) -> pa.Table:
    items = most_frequent(model.counts, BROADCAST_ROWS.get(model.counts.sparkSession))
    log_probs = model.with_prices(items.select("item")).select("item", "log10")
    return log_probs.toArrow().combine_chunks()


def _score_frequent_items(texts: pa.ListArray, log_probs: pa.Table) -> pa.StructArray:
    """Sum the scores of each text's items found in ``log_probs`` and list the rest as rare."""
    items = texts.flatten()
    n_items = arrays.list_lengths(texts).astype(np.int64)
    indices = pc.index_in(items, log_probs["item"]).fill_null(len(log_probs)).to_numpy()
    log10 = arrays.sums_by_list(
        np.append(log_probs["log10"], 0.0)[indices], n_items, np.float64
    )
    is_rare = indices == len(log_probs)
    n_rare = arrays.sums_by_list(is_rare, n_items)
    columns = [
        n_items,
        n_items - n_rare,
        log10,
        arrays.to_list_array(items.filter(is_rare), n_rare),
    ]
    return pa.StructArray.from_arrays(columns, ["n_items", "n_known", "log10", "rare"])
