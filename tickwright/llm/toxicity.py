"""Toxicity filtering with a classifier chain.

Each category has a linear model whose features are a text's terms and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, with feature selection also done out
of fold, so later models learn how reliable those probabilities are on unseen documents.

Spark samples the examples, counts terms per fold and selects the informative ones. The driver then
fits on a sparse matrix whose size is bounded by the config. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickwright.llm import arrays
from tickwright.llm.frames import map_texts, unnest_columns, sanitize_text, nest_columns
from tickwright.scaling.groups import first_by
from tickwright.session import cut_lineage

_SWEEPS, _TOLERANCE = 60, 1e-3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    At most ``max_examples`` labelled documents are sampled by id hash. Each model uses up to
    ``max_terms`` terms whose G statistic for its category is at least ``min_evidence``. Terms are
    words and their prefixes, which generalize to unseen inflections.
    """

    max_examples: int = 20_000
    folds: int = 3
    max_terms: int = 2_000
    min_evidence: float = 10.0
    l1_penalty: float = 0.5
    stem_lengths: tuple[int, ...] = (4, 5)

    def __post_init__(self) -> None:
        if self.folds < 2 or self.max_examples < 1 or self.max_terms < 1:
            raise ValueError("a chain needs two folds, an example and a term at least")


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Row ``i`` of the weights and intercepts belongs to ``categories[i]``."""

    categories: tuple[str, ...]
    stem_lengths: tuple[int, ...]
    terms: pa.StringArray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, texts: pa.StringArray) -> pa.StructArray:
        """Predict the probability of every category for each text."""
        text_indices, term_indices, _ = _find_term_occurrences(
            texts, self.stem_lengths, self.terms
        )
        probs = np.zeros((len(self.categories), len(texts)))
        for i, weights in enumerate(self.term_weights):
            logits = (
                np.bincount(text_indices, weights[term_indices], len(texts))
                + self.intercepts[i]
            )
            probs[i] = _sigmoid(logits + self.earlier_weights[i] @ probs)
        return pa.StructArray.from_arrays(list(probs), list(self.categories))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain over ``categories``, in the given order.

    ``labels`` has ``doc_id`` and one 0/1 column per category. A null label excludes the example
    from that category only, and labels without a document are ignored. Duplicate texts count as one
    example, and conflicting labels resolve to 1. A category with no positive examples gets a low
    probability for every text.
    """
    examples = cut_lineage(_sample_training_examples(docs, labels, categories, config))
    example_labels = examples.drop("terms").toArrow().sort_by("example").to_pandas()
    selected = _select_informative_terms(
        examples, example_labels, len(categories), config
    )
    terms = pa.array(selected["term"].unique(), pa.string())
    posting_lists = _build_posting_lists(
        examples, example_labels["example"].to_numpy(), terms
    )
    selected["number"] = pc.index_in(
        pa.array(selected["term"], pa.string()), terms
    ).to_numpy()

    n_categories = len(categories)
    fold_ids = example_labels["fold"].to_numpy()
    term_weights = np.zeros((n_categories, len(terms)))
    dense_weights = np.zeros((n_categories, n_categories + 1))
    dense_features = [np.ones(len(example_labels))]
    for category_index in range(n_categories):
        target = example_labels[f"label_{category_index}"].to_numpy(float)
        out_of_fold_probs = np.zeros(len(example_labels))
        holdout_folds = range(config.folds) if category_index < n_categories - 1 else ()
        for holdout in (*holdout_folds, config.folds):
            term_indices = selected["number"][
                (selected["link"] == category_index) & (selected["left_out"] == holdout)
            ]
            train_target = np.where(fold_ids == holdout, np.nan, target)
            term_coefs, dense_coefs, logits = _fit_logistic_regression(
                [posting_lists[i] for i in term_indices],
                dense_features,
                train_target,
                config,
            )
            out_of_fold_probs[fold_ids == holdout] = _sigmoid(
                logits[fold_ids == holdout]
            )
        (
            term_weights[category_index, term_indices],
            dense_weights[category_index, : len(dense_coefs)],
        ) = (term_coefs, dense_coefs)
        dense_features.append(out_of_fold_probs)
    weights = (term_weights, dense_weights[:, 1:], dense_weights[:, 0])
    return ClassifierChain(tuple(categories), config.stem_lengths, terms, *weights)


def with_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``<category>_probability`` column for each category and a ``rejected`` flag.

    A document is rejected if any category in ``reject`` (all by default) exceeds ``threshold``.
    Each row is classified by its text alone, and blank texts are never rejected.
    """
    probability_columns = {
        f"{name}_probability": col("found")[name] for name in chain.categories
    }
    return unnest_columns(
        _classify_documents(docs, chain, reject, threshold),
        **probability_columns,
        rejected=col("rejected"),
    )


def drop_rejected(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that ``with_toxicity`` rejects, keeping only the input columns."""
    return unnest_columns(
        _classify_documents(docs, chain, reject, threshold).where(~col("rejected"))
    )


def _classify_documents(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None,
    threshold: float,
) -> DataFrame:
    schema = ", ".join(f"`{name}` double" for name in chain.categories)
    scored = nest_columns(docs, found=map_texts(chain.probabilities, schema))
    exceeds_threshold = array(
        *(col("found")[name] > threshold for name in reject or chain.categories)
    )
    has_words = sanitize_text("row.text").rlike(r"\S")
    return scored.withColumn(
        "rejected", array_contains(exceeds_threshold, True) & has_words
    )


def _find_term_occurrences(
    texts: pa.StringArray,
    stem_lengths: Sequence[int],
    terms: pa.StringArray | None = None,
) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return the text and term indices of each distinct (text, term) pair, and the vocabulary.

    The vocabulary is ``terms`` if given, otherwise every term in ``texts``.
    """
    tokens = arrays.split_words(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM\pN]+", " "
    )
    words_by_token = arrays.split_words(normalized)
    words = words_by_token.flatten()
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in stem_lengths)
    candidate_terms = pa.concat_arrays(
        [words, *(pc.binary_join_element_wise(s, "*", "") for s in stems)]
    )
    terms = candidate_terms.unique() if terms is None else terms

    term_indices = pc.index_in(candidate_terms, terms).fill_null(-1).to_numpy()
    term_indices = term_indices.reshape(1 + len(stem_lengths), len(words)).T
    terms_by_word = arrays.to_list_array(
        term_indices[term_indices >= 0], (term_indices >= 0).sum(axis=1)
    )
    terms_by_token = arrays.concat_lists(
        terms_by_word, arrays.list_lengths(words_by_token)
    )
    terms_by_text = arrays.concat_lists(
        terms_by_token.take(encoded_tokens.indices), arrays.list_lengths(tokens)
    )
    pairs = np.sort(
        arrays.parent_indices(arrays.list_lengths(terms_by_text)) << 32
        | terms_by_text.flatten().to_numpy()
    )
    return *np.divmod(pairs[arrays.find_runs(pairs)[0]], 1 << 32), terms


def _distinct_terms(texts: pa.StringArray, stem_lengths: Sequence[int]) -> pa.ListArray:
    text_indices, term_indices, terms = _find_term_occurrences(texts, stem_lengths)
    return arrays.to_list_array(
        terms.take(term_indices), np.bincount(text_indices, minlength=len(texts))
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig,
) -> DataFrame:
    """Sample labelled texts and return their ``example`` id, ``fold``, labels and ``terms``."""
    label_names = [f"label_{i}" for i in range(len(categories))]
    binary_labels = (
        (col(category).cast("double") > 0).cast("int") for category in categories
    )
    max_labels = [F.max(name).alias(name) for name in label_names]
    doc_labels = (
        labels.select("doc_id", *binary_labels)
        .toDF("doc_id", *label_names)
        .groupBy("doc_id")
        .agg(*max_labels)
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated = first_by(
        texts.withColumn("text", sanitize_text()), ["doc_id"], ["text"]
    )
    return (
        deduplicated.groupBy(xxhash64("text").alias("example"))
        .agg(*max_labels, F.min("text").alias("text"))
        .withColumn("fold", pmod("example", lit(config.folds)))
        .withColumn("terms", _terms_column(config))
        .drop("text")
    )


def _terms_column(config: ChainTrainingConfig) -> Column:
    return map_texts(
        partial(_distinct_terms, stem_lengths=config.stem_lengths), "array<string>"
    )


def _select_informative_terms(
    examples: DataFrame,
    example_labels: pd.DataFrame,
    n_categories: int,
    config: ChainTrainingConfig,
) -> pd.DataFrame:
    """Select the top terms for each category (``link``) and holdout fold (``left_out``).

    Terms are ranked by descending G statistic. ``left_out == config.folds`` means no holdout.
    """
    # Count each term's examples once per stratum, i.e. per fold and label combination.
    stratum_columns = ["fold", *(f"label_{i}" for i in range(n_categories))]
    counts = (
        examples.select(*stratum_columns, explode("terms").alias("term"))
        .groupBy("term", *stratum_columns)
        .count()
    )
    counts_by_term = counts.groupBy("term").agg(
        collect_list(struct(*stratum_columns, "count")).alias("kinds"),
        F.sum("count").alias("count"),
    )

    def build_contingency_table(category_index: int, holdout: int) -> Column:
        def count_with_label(label: int) -> Column:
            condition = f"k.fold != {holdout} AND k.label_{category_index} = {label}"
            return expr(
                f"aggregate(kinds, 0L, (n, k) -> n + if({condition}, k.count, 0))"
            )

        labels = example_labels[f"label_{category_index}"][
            example_labels["fold"] != holdout
        ]
        return struct(
            lit(category_index).alias("link"),
            lit(holdout).alias("left_out"),
            count_with_label(1).alias("hits"),
            count_with_label(0).alias("false_alarms"),
            lit(float((labels == 1).sum())).alias("positives"),
            lit(float((labels == 0).sum())).alias("negatives"),
        )

    contingency_tables = [
        build_contingency_table(i, fold)
        for i in range(n_categories)
        for fold in range(config.folds + 1)
    ]
    rank_window = Window.partitionBy("link", "left_out").orderBy(
        desc("evidence"), "term"
    )
    selected = (
        counts_by_term.where("count > 1")
        .select("term", inline(array(*contingency_tables)))
        .where("hits * negatives > false_alarms * positives")
        .select("link", "left_out", "term", _g_statistic().alias("evidence"))
        .where(col("evidence") >= config.min_evidence)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= config.max_terms)
    )
    return selected.toArrow().to_pandas().sort_values(["link", "left_out", "rank"])


def _g_statistic() -> Column:
    """Compute twice the log-likelihood ratio of per-class term rates to a single pooled rate."""

    def log_likelihood(n_with_term: Column, total: Column) -> Column:
        def cell_log_likelihood(count: Column) -> Column:
            return when(count > 0, count * log(count / total)).otherwise(0.0)

        return cell_log_likelihood(n_with_term) + cell_log_likelihood(
            total - n_with_term
        )

    true_positives = col("hits")
    false_positives = col("false_alarms")
    positives = col("positives")
    negatives = col("negatives")
    per_class_log_likelihood = log_likelihood(
        true_positives, positives
    ) + log_likelihood(false_positives, negatives)
    return 2 * (
        per_class_log_likelihood
        - log_likelihood(true_positives + false_positives, positives + negatives)
    )


def _build_posting_lists(
    examples: DataFrame, order: np.ndarray, terms: pa.StringArray
) -> list[np.ndarray]:
    """For each term, return the indices in ``order`` of the examples that contain it."""
    term_table = pa.table(
        {"term": terms, "number": np.arange(len(terms), dtype=np.int32)}
    )
    term_lookup = broadcast(examples.sparkSession.createDataFrame(term_table))
    pairs = examples.select("example", explode("terms").alias("term")).join(
        term_lookup, "term"
    )
    postings = (
        pairs.drop("term")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("number", "example")])
    )
    split_points = postings["number"].to_numpy().searchsorted(np.arange(1, len(terms)))
    return np.split(order.searchsorted(postings["example"].to_numpy()), split_points)


def _fit_logistic_regression(
    posting_lists: list[np.ndarray],
    dense_features: list[np.ndarray],
    target: np.ndarray,
    config: ChainTrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit by coordinate descent and return term coefficients, dense coefficients and all logits.

    Examples with a NaN target are scored but excluded from training. The first dense feature is the
    constant for the intercept. Term coefficients are constrained to be non-negative, so padding a
    text with harmless words cannot lower its score.
    """
    train_mask, target = ~np.isnan(target), np.nan_to_num(target)
    prior = np.zeros(len(dense_features))
    prior[0] = np.log((target.sum() + 0.5) / (train_mask.sum() - target.sum() + 1))
    term_coefs, dense_coefs, logits = (
        np.zeros(len(posting_lists)),
        prior.copy(),
        np.full(len(target), prior[0]),
    )

    def newton_step(rows, values, penalty_gradient: float) -> float:
        probs = _sigmoid(logits[rows])
        masked_values = train_mask[rows] * values
        gradient = masked_values @ (probs - target[rows]) + penalty_gradient
        return np.clip(
            -gradient / (masked_values**2 @ (probs * (1 - probs)) + _L2_PENALTY), -1, 1
        )

    for _ in range(_SWEEPS):
        previous_logits = logits.copy()
        for i, rows in enumerate(posting_lists):
            penalty_gradient = config.l1_penalty + _L2_PENALTY * term_coefs[i]
            step = max(newton_step(rows, 1.0, penalty_gradient), -term_coefs[i])
            term_coefs[i] += step
            logits[rows] += step
        for i, values in enumerate(dense_features):
            step = newton_step(
                slice(None), values, _L2_PENALTY * (dense_coefs[i] - prior[i])
            )
            dense_coefs[i] += step
            logits += step * values
        if np.allclose(logits, previous_logits, rtol=0, atol=_TOLERANCE):
            break
    return term_coefs, dense_coefs, logits


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
