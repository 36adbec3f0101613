"""Test the built-in corpus queries on the sample data against SQL and ``tokenizers``."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm.test_simhash import reference_fingerprint
from tickwright.llm import queries, queries_sql
from tickwright.llm.pieces import read_tokenizer
from tickwright.sources.datasets import dataset_path


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(
        dataset_path(sample_dir, "documents"), columns=["doc_id", "text"]
    )
    return {
        doc_id: text or "" for doc_id, text in collect_rows(table.sort_by("doc_id"))
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ppm_scores, "WORD_MODEL_SCORES"),
        (queries.nearest_embeddings, "NEAREST_EMBEDDINGS"),
        (queries.url_verdicts, "URL_RULE_MATCHES"),
        (queries.curriculum_mix, "SOURCE_SIZES"),
        (queries.embedding_groups, "EMBEDDING_LINK_COUNTS"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, texts, query, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.register(name, pq.read_table(dataset_path(sample_dir, name)))
        held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts]
        connection.register(
            "folds", pa.table({"doc_id": list(texts), "held_out": held_out})
        )
        rules = pd.DataFrame(queries.URL_RULES, columns=["verdict", "host", "path"])
        connection.register("url_rules", rules)
        expected = connection.sql(getattr(queries_sql, statement)).to_arrow_table()
    assert_same_rows(query(spark, sample_dir).select(*expected.column_names), expected)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))

    def summarize_tokens(ids: list[int]) -> tuple:
        contents = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    result = queries.bpe_round_trip(spark, sample_dir)
    assert explain_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in explain_plan(result)
    assert_same_rows(
        result,
        [(doc_id, *summarize_tokens(e.ids)) for doc_id, e in zip(texts, encoded)],
    )


def test_stored_token_checksums_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encoded]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_group(
    spark, sample_dir, texts
):
    rows = collect_rows(queries.simhash_groups(spark, sample_dir))
    assert all(
        fp == f"{reference_fingerprint(texts[doc_id]):016x}"
        for doc_id, fp, _ in rows[:100]
    )
    assert len({(texts[doc_id], group) for doc_id, _, group in rows}) == len(
        set(texts.values())
    )


def test_each_source_is_within_half_a_document_of_target_size(spark, sample_dir):
    plan = queries.curriculum_mix(spark, sample_dir).toArrow().to_pandas()
    by_source = plan.groupby("source", dropna=False)
    sources = by_source.agg(
        {"target": "max", "taken": "sum", "size": "max", "source_size": "max"}
    )
    weights = 1 + np.arange(len(sources)) % 3
    uncapped_targets = weights * (sources["target"] / weights).max()
    assert np.allclose(
        sources["target"], np.minimum(uncapped_targets, 3 * sources["source_size"])
    )
    assert sources["target"].sum() == pytest.approx(plan["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"] / 2).all()
    assert (plan["taken"] <= 3 * plan["size"]).all()


@pytest.mark.parametrize(
    "query", [queries.toxicity_verdicts, queries.texts_without_boilerplate]
)
def test_query_returns_one_row_per_document(spark, sample_dir, texts, query):
    assert_same_rows(
        query(spark, sample_dir).select("doc_id"), [(doc_id,) for doc_id in texts]
    )
