"""Test the corpus pipeline end to end on a synthetic corpus seeded with known cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, document_table, documents, random_text
from tickwright.llm.pieces import read_tokenizer
from tickwright.llm.queries import WORD_TOKENIZER
from tickwright.session import session_settings

# Synthetic placeholder for abusive language.
TOXIC_WORD = "xqzaa"


def write_corpus(data_dir: Path, rows: list[tuple], labelled: int) -> pa.Table:
    docs = document_table(rows)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["extra"] * len(docs), pa.string()))
    toxic = pa.array(
        [int(TOXIC_WORD in text) for _, text, _ in rows[:labelled]], pa.int32()
    )
    quality = pa.array([1] * labelled, pa.int32())
    labels = pa.table(
        {"doc_id": docs["doc_id"][:labelled], "quality": quality, "toxic": toxic}
    )
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(labels, data_dir / "labels.parquet")
    return docs


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(20)
    bodies = [
        random_text(rng, 200) + f" {TOXIC_WORD}" * (n % 10 == 9) for n in range(120)
    ]
    rows = [
        (n, f"{body}\nSeen by {n} readers", "abc"[n % 3])
        for n, body in enumerate(bodies)
    ]
    duplicates = [(200 + n, bodies[n % 2], "a") for n in range(8)] + [
        (210, bodies[2].upper(), "b")
    ]
    edge_cases = [rows[3], (300, None, None), (None, "no id or source", None)]
    input_table = write_corpus(tmp_path, rows + duplicates + edge_cases, labelled=80)

    monkeypatch.setattr(corpus_pipeline, "scratch_dir", lambda *_: str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 7}):
        result_df = corpus_pipeline.run(spark, str(tmp_path))
    stage_tables = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == input_table.column_names for table in stage_tables)
    filtered, cleaned, deduped, mixed = (
        collect_rows(t.select(["doc_id", "text"])) for t in stage_tables
    )

    non_toxic_ids = [n for n in range(120) if n % 10 != 9]
    assert len(filtered) == len(cleaned) == len(input_table) - 12
    assert not any(TOXIC_WORD in (text or "") for _, text in filtered)
    assert [n for n, text in cleaned if "Seen by" in (text or "")] == [0]
    assert sorted(n for n, text in deduped if text and n is not None) == non_toxic_ids
    assert set(mixed) < set(deduped) and len(mixed) > len(set(mixed))

    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    expected = [
        (position, n, tokenizer.encode(text).ids)
        for position, (n, text) in enumerate(mixed)
    ]
    assert (
        collect_rows(
            result_df.orderBy("position").select("position", "doc_id", "token_ids")
        )
        == expected
    )


@pytest.mark.parametrize("words", [2, 40])
def test_keeps_one_duplicate_when_first_copy_retains_footer(spark, words):
    rng = random.Random(21)
    body = random_text(rng, words)
    other_body = random_text(rng, 40)
    footer = random_text(rng, 20)
    duplicate_text = f"{body}\n{footer}"
    docs_df = documents(
        spark,
        [(1, duplicate_text), (2, duplicate_text), (3, f"{other_body}\n{footer}")],
    )
    cleaned_df = corpus_pipeline.drop_boilerplate(spark, docs_df, "")
    deduped_df = corpus_pipeline.drop_near_copies(spark, cleaned_df, "").filter(
        "text != ''"
    )
    assert sorted(collect_rows(deduped_df.select("doc_id", "text"))) == [
        (1, duplicate_text),
        (3, other_body),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [], labelled=0)
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
