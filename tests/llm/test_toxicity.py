"""Test the accuracy of the toxicity classifier chain on held-out documents."""

import random

import pytest
from pyspark.sql.functions import avg, col

from tests.compare import collect_column, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tickwright.llm.queries import read_table
from tickwright.llm.toxicity import (
    ChainTrainingConfig,
    drop_rejected,
    fit_chain,
    with_toxicity,
)

# Synthetic placeholder words for insults and threats.
INSULTS = ("xqzaa", "xqzab", "xqzac")
THREATS = ("wyrrk", "wyrrp")
CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labelled_document(rng: random.Random, doc_id: int) -> tuple[tuple, tuple]:
    has_insult = rng.random() < 0.2
    has_threat = rng.random() < 0.1
    toxic_terms = [rng.choice(INSULTS).upper() + "!"] * has_insult + [
        f"«{rng.choice(THREATS)}»"
    ] * has_threat
    text = " ".join([random_text(rng, 30), *toxic_terms, random_text(rng, 5)])
    return (doc_id, text), (
        doc_id,
        int(has_insult),
        int(has_threat),
        int(has_insult or has_threat),
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return tuple(zip(*(make_labelled_document(rng, doc_id) for doc_id in range(700))))


@pytest.fixture(scope="module")
def chain(spark, examples):
    docs, labels = examples
    edge_case_labels = [
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (501, None, None, None),
        labels[0],
    ]
    train_labels = spark.createDataFrame(
        [*labels[:500], *edge_case_labels], LABEL_SCHEMA
    )
    return fit_chain(
        with_conflicting_columns(documents(spark, [*docs, docs[0]])),
        train_labels,
        CATEGORIES,
    )


def test_predictions_match_held_out_labels_for_every_category(spark, chain, examples):
    docs, labels = examples
    scored = with_toxicity(documents(spark, docs[500:]), chain)
    predictions = scored.selectExpr(
        "doc_id", *(f"int({name}_probability > 0.5)" for name in CATEGORIES)
    )
    assert sorted(collect_rows(predictions)) == list(labels[500:])


def test_later_classifier_uses_earlier_probabilities(spark, examples):
    docs, labels = examples
    train_labels = spark.createDataFrame(labels[:500], LABEL_SCHEMA)
    chain = fit_chain(
        documents(spark, docs),
        train_labels,
        CATEGORIES,
        ChainTrainingConfig(max_terms=1),
    )
    assert chain.earlier_weights[2, 1] > 3
    scored = with_toxicity(
        documents(spark, [(1, f"ka {THREATS[0]} lo")]), chain, ["toxic"]
    )
    assert collect_column(scored, "rejected") == [True]


def test_overfitted_classifier_gets_low_weight(spark):
    rng = random.Random(2)
    docs = documents(spark, [(doc_id, random_text(rng, 60)) for doc_id in range(300)])
    random_labels = [(doc_id, *[rng.randrange(2)] * 3) for doc_id in range(300)]
    config = ChainTrainingConfig(min_evidence=0, l1_penalty=0.01, max_terms=300)
    chain = fit_chain(
        docs, spark.createDataFrame(random_labels, LABEL_SCHEMA), CATEGORIES[:2], config
    )
    assert chain.earlier_weights[1, 0] < 1


def test_detects_toxicity_in_long_texts_and_unseen_inflections(spark, chain):
    long_text = random_text(random.Random(3), 20) + " ka" * 1_000_000
    docs = documents(
        spark, [(1, f"{long_text} {INSULTS[0]}"), (2, long_text), (3, "lo xqzaish mi")]
    )
    assert collect_column(with_toxicity(docs, chain), "rejected", "doc_id") == [
        True,
        False,
        True,
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark, chain):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ka lo"), (7, "mi"), (7, "mi")]
    docs = with_conflicting_columns(documents(spark, [*clean_rows, (None, INSULTS[1])]))
    filtered = drop_rejected(docs, chain)
    assert filtered.columns == docs.columns
    assert collect_rows(filtered) == collect_rows(docs)[:-1]
    assert len(with_toxicity(docs, chain).columns) == 5 + len(
        CONFLICTING_COLUMNS
    ) + len(CATEGORIES)


def test_untrained_chain_rejects_nothing(spark):
    chain = fit_chain(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES
    )
    assert drop_rejected(documents(spark, [(1, INSULTS[0])]), chain).count() == 1
    assert with_toxicity(documents(spark, []), chain).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels").selectExpr(
        "*", "1 - quality AS junk"
    )
    chain = fit_chain(docs, labels.filter("doc_id % 4 > 0"), ["junk", "toxic"])
    scored = with_toxicity(docs, chain, ["toxic"]).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    # Recall is limited because some sample documents labelled toxic are junk with no toxic words left.
    rejection_rates = dict(
        collect_rows(scored.groupBy("toxic").agg(avg(col("rejected").cast("int"))))
    )
    assert rejection_rates[0] < 0.02 and rejection_rates[1] > 0.5
    assert scored.selectExpr("avg(int(rejected = (toxic = 1)))").first()[0] > 0.93
