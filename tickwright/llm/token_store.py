"""On-disk token id storage, compressed by ``range_coder`` into independently decodable blocks.

A store is a directory of Parquet files with one row per block, holding its position in the corpus,
its document ids and lengths, and the encoded bytes. Spark's writer commits the files, so task
retries leave no duplicates and any file system that Spark supports can be used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tickwright.llm import arrays
from tickwright.llm.frames import broadcast, sanitize_text, with_partition_offset
from tickwright.llm.range_coder import decode_block, encode_block
from tickwright.llm.text_encoder import TextEncoder

BLOCK_IDS = 2_000_000

_BLOCK_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<int>, code binary"
# Readers load all of a file's blocks at once, so this bounds their memory use.
_BLOCKS_PER_FILE = 16


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write each text's token ids, followed by ``end_id``, to a new store in ``doc_id`` order.

    ``tokenizer_json`` is the content of a ``tokenizers`` file; no special tokens are added. A null
    or empty text produces only ``end_id``. Null document ids sort last, ties are broken by text
    hash, and duplicate rows are all written. A block ends with the document that brings it to
    ``block_ids`` tokens. If fewer than half that many remain in the shard, they are merged into
    that block. The texts are shuffled once, to range-partition them by id.
    """
    encoder = TextEncoder(tokenizer_json)
    if block_ids < 1 or not 0 <= end_id < encoder.vocabulary:
        raise ValueError("block_ids must be positive, and end_id in the vocabulary")
    broadcast_encoder = broadcast(docs.sparkSession, encoder)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    encode_partition = partial(
        _write_shard, encoder=broadcast_encoder, end_id=end_id, block_ids=block_ids
    )
    writer = sorted_texts.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.option(
        "maxRecordsPerFile", _BLOCKS_PER_FILE
    )
    writer.option("parquet.enable.dictionary", False).parquet(path, compression="none")


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` is an array or, if
    ``packed``, a binary of little-endian uint32 values. A corrupt block fails the job.
    """
    blocks = with_partition_offset(
        spark.read.schema(_BLOCK_SCHEMA).parquet(path), "shard", F.sum("n_ids")
    )
    projected = blocks.selectExpr(
        "part_start + offset AS start", "doc_ids", "lengths", "code"
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return projected.mapInArrow(partial(_read_blocks, packed=packed), schema)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in arrays.iter_text_chunks(batch["text"]):
            ids = encoder.encode(texts)
            lengths = arrays.list_lengths(ids)
            terminated_ids = np.insert(
                ids.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            columns = [
                batch["doc_id"][row_slice],
                arrays.to_list_array(terminated_ids, lengths + 1),
            ]
            yield pa.record_batch(columns, ["doc_id", "ids"])


def _group_into_blocks(
    documents: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_capacity = [], block_ids
    for batch in documents:
        while len(batch):
            cumulative_tokens = np.cumsum(arrays.list_lengths(batch["ids"]))
            n_rows = min(
                int(cumulative_tokens.searchsorted(remaining_capacity)) + 1, len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_capacity = remaining_capacity - cumulative_tokens[n_rows - 1]
            if remaining_capacity <= 0:
                block = pa.concat_batches(buffer)
                buffer = []
                remaining_capacity = block_ids
                yield block
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_short_tail(
    blocks: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Merge a short final block into the previous one.

    A short block would take as many range coding steps as a full one.
    """
    pending = None
    for block in blocks:
        if pending is None:
            pending = block
        elif 2 * len(block["ids"].flatten()) < block_ids:
            pending = pa.concat_batches([pending, block])
        else:
            yield pending
            pending = block
    if pending is not None:
        yield pending


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int, block_ids: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    blocks = _group_into_blocks(
        _tokenize_batches(batches, encoder.value, end_id), block_ids
    )
    for block in _merge_short_tail(blocks, block_ids):
        ids = block["ids"].flatten().to_numpy()
        row = {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": arrays.to_list_array(block["doc_id"], [len(block)]),
            "lengths": arrays.to_list_array(
                arrays.list_lengths(block["ids"]), [len(block)]
            ),
            "code": [encode_block(ids, encoder.value.vocabulary)],
        }
        yield pa.record_batch(row)
        offset += len(ids)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, doc_ids, lengths, encoded in zip(*batch.columns):
            n_tokens = lengths.values.to_numpy().astype(np.int64)
            doc_starts = block_start.as_py() + arrays.lengths_to_offsets(n_tokens)[:-1]
            ids = arrays.to_list_array(decode_block(encoded.as_py()), n_tokens)
            columns = [
                doc_ids.values,
                doc_starts,
                n_tokens,
                arrays.pack_token_ids(ids) if packed else ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
