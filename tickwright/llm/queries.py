"""Predefined corpus queries that run with production settings on a directory of datasets.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``NAME.parquet``.
Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tickwright.llm import curriculum, token_store
from tickwright.llm.bpe import compile_lexicon
from tickwright.llm.embedding_dedup import near_duplicate_vectors
from tickwright.llm.frames import unnest_columns, with_position, nest_columns
from tickwright.llm.line_templates import drop_template_lines
from tickwright.llm.pieces import read_tokenizer
from tickwright.llm.pivot_search import quantize_vector, top_inner_products
from tickwright.llm.ppm import fit_ppm
from tickwright.llm.scoring import fit_unigram, score_documents
from tickwright.llm.simhash import near_duplicate_groups
from tickwright.llm.toxicity import ClassifierChain, fit_chain, with_toxicity
from tickwright.llm.url_filter import ALLOW, BLOCK, classify_pages
from tickwright.session import scratch_dir, create_local_dataframe
from tickwright.sources.datasets import dataset_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

REJECTED_CATEGORIES = ("toxic",)

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset without enforcing a schema."""
    return spark.read.parquet(dataset_path(data_dir, name))


def url_rules(spark: SparkSession) -> DataFrame:
    """Return the default URL allow and block rules as a DataFrame."""
    return create_local_dataframe(
        spark, pd.DataFrame(URL_RULES, columns=["verdict", "host", "path"])
    )


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the labelled documents, using predicted junk to predict toxicity."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - col("quality")
    )
    return fit_chain(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def build_ramp_schedules(docs: DataFrame) -> DataFrame:
    """Build a weight schedule for each source.

    Weights start equal and average 1, 2, 3, 1, ... for the sources in sorted order, nulls last.
    """
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    ranked_sources = with_position(sources, ["source"])
    return ranked_sources.selectExpr(
        "source", "array(1, 1 + 2 * (position % 3)) AS weights"
    )


def with_word_tokens(docs: DataFrame, lexicon_from: DataFrame) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    lexicon = compile_lexicon(lexicon_from, read_tokenizer(WORD_TOKENIZER))
    return unnest_columns(
        nest_columns(docs, coded=lexicon.round_trip()),
        token_ids=col("coded.token_ids"),
        n_tokens=size("coded.token_ids").cast("long"),
        ids_sha256=sha2("coded.packed", 256),
        decoded_sha256=sha2("coded.decoded", 256),
    )


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents")
    classified_docs = with_toxicity(
        docs, fit_toxicity_chain(spark, data_dir), REJECTED_CATEGORIES
    )
    return classified_docs.select(
        "doc_id", "rejected", "toxic_probability", "junk_probability"
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM and a word unigram model.

    About one in seven documents is held out from training.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    unigram_model = fit_unigram(docs.where(~is_held_out))
    scored_docs = score_documents(
        docs, {"words": unigram_model, "bytes": fit_ppm(docs.where(~is_held_out))}
    )
    return scored_docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("words.n_items").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("bytes.log10").alias("score"),
        (col("bytes.log10") * -math.log2(10) / col("bytes.n_items")).alias(
            "bits_per_byte"
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for every fiftieth ``vec_id``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized_df = embeddings.select(
        "vec_id", quantize_vector("embedding", 256).alias("embedding")
    )
    return top_inner_products(
        quantized_df.where(col("vec_id") % 50 == 0), quantized_df, k=5
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level token count, and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenized_docs = with_word_tokens(docs, lexicon_from=docs)
    return tokenized_docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with recurring templates from each document, and report their line numbers."""
    cleaned_docs = drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_docs.withColumn("n_dropped", size("dropped_lines"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, using the default rules and their declared aliases."""
    return classify_pages(read_table(spark, data_dir, "pages"), url_rules(spark))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's usage and positions in the training mix, ordered by first position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = curriculum.plan_mix(docs, build_ramp_schedules(docs))
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write byte-level token ids to a compressed store, then read back a summary per document."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = scratch_dir(spark, "tokens")
    token_store.write_tokens(docs, store_dir, read_tokenizer(BYTE_TOKENIZER))
    stored_docs = token_store.read_tokens(spark, store_dir, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group's minimum id and whether it is kept."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
