"""Prediction by partial matching (PPM): a byte-level language model pretrained on a whole corpus.

Each byte is predicted from the longest context in which it was observed. Each longer context first
codes an escape, weighted by its number of distinct successors (method C), and those successors are
excluded from the shorter contexts. The empty context backs off to a uniform distribution over the
remaining bytes.

The context trie is a DataFrame with one row per node, so it scales with the corpus and is never
pruned or collected. A node has at most 256 successors and 256 children, which bounds the size of
every group when building the trie.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log10,
    map_from_entries,
    max_by,
    size,
    struct,
    try_element_at,
    when,
)

from tickwright.llm import arrays
from tickwright.llm.frames import count_items
from tickwright.session import cut_lineage

MAX_ORDER = 6
# This byte never occurs in UTF-8. It marks the end of each text and pads its initial context.
BOUNDARY = 0xFF
_ALPHABET_SIZE = 256


def byte_grams(texts: pa.StringArray, order: int) -> pa.ListArray:
    """Return a packed n-gram for every byte of each text, including its end marker.

    Each n-gram is one integer, with the byte in the low bits and the preceding ``order`` bytes
    above it. Texts are normalized first: A to Z are lowercased and words joined by single spaces.
    """
    data, lengths = arrays.string_bytes(
        pc.binary_join(arrays.split_words(pc.ascii_lower(texts)), " ")
    )
    # Surround each text with eight boundary bytes so each n-gram reads as one big-endian integer.
    offsets = arrays.lengths_to_offsets(lengths)
    padded = np.insert(data, np.repeat(offsets, 8), BOUNDARY)
    windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=(1,))
    is_ngram = np.ones(len(windows), bool)
    is_ngram[(offsets[1:] + 8 * np.arange(len(texts)))[:, None] + np.arange(1, 8)] = (
        False
    )
    return arrays.to_list_array(
        (windows & (1 << 8 * (order + 1)) - 1)[is_ngram], lengths + 1
    )


@dataclass(frozen=True)
class PpmModel:
    """A fitted PPM model for ``scoring.score_documents``, with ``byte_grams`` as its items.

    Each ``trie`` row holds a node's ``depth`` and ``context``, the counts of its ``successors``,
    its total ``mass`` (successor counts plus escape count), and the log10 ``escape`` factor.
    """

    order: int
    counts: DataFrame
    trie: DataFrame

    @property
    def items_of(self) -> Callable[[pa.StringArray], pa.ListArray]:
        return partial(byte_grams, order=self.order)

    def with_prices(self, df: DataFrame) -> DataFrame:
        """Add each item's ``log10`` probability and ``is_known`` flag.

        Each distinct n-gram is scored against the trie once, then joined back to its rows.
        """
        path_nodes = _explode_trie_paths(df.select("item").distinct(), self.order)
        join_keys = ["depth", "context"]
        # Broadcast the top two levels to avoid skew: all paths share these nodes (257 at most).
        is_top = col("depth") <= 1
        top_nodes = path_nodes.filter(is_top).join(
            broadcast(self.trie.filter(is_top)), join_keys, "left"
        )
        deeper_nodes = path_nodes.filter(~is_top).join(
            self.trie.filter(~is_top), join_keys, "left"
        )

        match_log_prob = log10(try_element_at("successors", col("byte")) / col("mass"))
        scored_nodes = top_nodes.union(deeper_nodes).withColumn("match", match_log_prob)
        match_depth = when(isnotnull("match"), col("depth"))
        byte_log_prob = coalesce(
            max_by("match", match_depth), lit(-math.log10(_ALPHABET_SIZE))
        )
        escape_log_prob = coalesce(
            F.sum(when(isnull("match"), col("escape"))), lit(0.0)
        )
        item_scores = scored_nodes.groupBy("item").agg(
            (byte_log_prob + escape_log_prob).alias("log10"),
            (count("match") > self.order).alias("is_known"),
        )
        return df.join(cut_lineage(item_scores), "item")


def fit_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Fit a PPM model with contexts of up to ``order`` bytes. Empty input gives a uniform model."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    counts = cut_lineage(count_items(docs, partial(byte_grams, order=order), "long"))
    edges = (
        _explode_trie_paths(counts, order)
        .groupBy("depth", "context", "byte")
        .agg(F.sum("count").alias("n"))
    )
    nodes = edges.groupBy("depth", "context").agg(
        map_from_entries(collect_list(struct("byte", "n"))).alias("successors"),
        (F.sum("n") + count("*")).alias("mass"),
    )
    return PpmModel(
        order, counts, cut_lineage(_with_escape_probabilities(cut_lineage(nodes)))
    )


def _explode_trie_paths(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per trie node, from the root to its full context."""
    return ngrams.withColumn("depth", explode(lit(list(range(order + 1))))).selectExpr(
        "*",
        "shiftright(item, 8) & (shiftleft(1L, 8 * depth) - 1) AS context",
        "int(item & 255) AS byte",
    )


def _with_escape_probabilities(nodes: DataFrame) -> DataFrame:
    """Add each node's log10 ``escape`` factor: its escape probability, adjusted for exclusion.

    A node's successors are a subset of its parent's, so excluding them just subtracts their counts
    from the parent's mass. This scales all the parent's remaining probabilities by the same factor.
    """
    parents = nodes.selectExpr(
        "depth + 1 AS depth",
        "context AS suffix",
        "successors AS inherited",
        "mass AS parent_mass",
    )
    suffix = expr("context & (shiftleft(1L, 8 * greatest(depth - 1, 0)) - 1)")
    nodes_with_parent = nodes.withColumn("suffix", suffix).join(
        parents, ["depth", "suffix"], "left"
    )
    # The root's parent is the uniform model, in which every byte has a count of one.
    parent_mass = coalesce("parent_mass", lit(_ALPHABET_SIZE))
    excluded_mass = expr(
        "aggregate(map_keys(successors), 0L, (n, b) -> n + nvl(inherited[b], 1))"
    )
    escape_factor = (
        size("successors") / col("mass") * parent_mass / (parent_mass - excluded_mass)
    )
    return nodes_with_parent.select(
        *nodes.columns, log10(escape_factor).alias("escape")
    )
