"""From raw documents to token ids in training order.

Removes toxic documents, boilerplate lines and near-duplicates, in that order, then mixes the
remaining documents by source and tokenizes them. Each stage consumes the full output of the
previous one, and all but the last preserve the input columns. See each stage's operator for how
malformed rows and other edge cases are handled.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickwright.llm import queries
from tickwright.llm.curriculum import training_order
from tickwright.llm.frames import with_file_position
from tickwright.llm.line_templates import TemplateTree, drop_template_lines
from tickwright.llm.simhash import drop_near_duplicates
from tickwright.llm.toxicity import drop_rejected
from tickwright.session import build_session, scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain fitted on the labelled data in ``sf_dir``."""
    return drop_rejected(
        docs, queries.fit_toxicity_chain(spark, sf_dir), queries.REJECTED_CATEGORIES
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    Repeated lines are kept in the first document containing them, so heavily duplicated text is
    not lost. A line of any length counts as repeated once it appears in two documents. With a
    higher threshold, the later of two duplicates could lose only its footer and then differ too
    much from the earlier one to be detected as a near-duplicate.
    """
    tree = TemplateTree(min_documents=2, short_tokens=0)
    cleaned_df = drop_template_lines(docs, tree, keep_first=True, report=False)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row each time the curriculum samples them."""
    return training_order(docs, queries.build_ramp_schedules(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``position`` in the mix and its ``token_ids``, with audit digests."""
    indexed_df = with_file_position(docs, ["doc_id", "source", "text"])
    return queries.with_word_tokens(indexed_df, lexicon_from=docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    staging_dir = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
