"""BPE encoding and decoding using a memory-mapped lexicon of the corpus's most frequent words.

Spark counts words across the corpus. The most frequent are encoded once and compiled, with their
token ids, into a minimal ``transducer``. It is written to shared storage, and all workers on a node
memory-map the same copy. Words missing from the lexicon fall back to the BPE merge rules, so the
lexicon affects only speed, never the token ids. Encoding and decoding require no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode

from tickwright.functions import ColumnOrName
from tickwright.llm import arrays
from tickwright.llm.frames import broadcast, count_items, map_texts, most_frequent
from tickwright.llm.merges import MergeRules, parse_merge_rules
from tickwright.llm.pieces import PieceCache
from tickwright.llm.transducer import Transducer, compile_words
from tickwright.llm.word_splitter import WordSplitter
from tickwright.session import cut_lineage, scratch_dir
from tickwright.sources.files import write_bytes

LEXICON_WORDS = 100_000

_IDS_AT_ONCE = 1 << 20


class _EncoderState:
    """Per-worker state: the lexicon file name, the word splitter and a cache of encoded pieces."""

    def __init__(self, file_name: str, splitter: WordSplitter):
        self._file_name = file_name
        self._splitter = splitter
        self._cache = PieceCache()

    def _mapped(self) -> dict[str, pa.Array]:
        batch = pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(self._file_name))
        ).get_batch(0)
        return {name: batch[name].values for name in batch.column_names}

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return self._cache.encode(arrays.split_words(texts), self._encode_pieces)

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        mapped = self._mapped()
        lexicon = Transducer(*(mapped[name].to_numpy() for name in Transducer._fields))
        rules = MergeRules(*(mapped[name].to_numpy() for name in MergeRules._fields))
        words = self._splitter.split(pieces)
        dict_array = words.flatten().dictionary_encode()
        found, found_ids = lexicon.lookup(dict_array.dictionary)
        ids = arrays.interleave(
            found, found_ids, rules.encode(dict_array.dictionary.filter(~found))
        )
        return arrays.concat_lists(
            ids.take(dict_array.indices), arrays.list_lengths(words)
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        tokens = self._mapped()["tokens"]
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(tokens))
        lengths = arrays.sums_by_list(in_vocab, arrays.list_lengths(ids))
        return pc.binary_join(
            arrays.to_list_array(tokens.take(flat_ids[in_vocab]), lengths), " "
        )


@dataclass(frozen=True)
class Lexicon:
    """BPE column functions whose output matches the ``tokenizers`` library for any text.

    Special tokens are neither added nor skipped; any that appear in the text map to their ids.
    Rows are processed independently. Null text encodes to an empty array, and null ids decode to
    an empty string.
    """

    _coder: Broadcast

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text as an array of token ids."""
        return map_texts(
            lambda texts: self._coder.value.encode(texts), "array<int>", text
        )

    def decode(self, ids: ColumnOrName = "token_ids") -> Column:
        """Decode an array of ids into space-separated tokens, skipping unknown ids."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in arrays.chunk_slices(
                    arrays.list_lengths(batch), _IDS_AT_ONCE
                ):
                    yield self._coder.value.decode(batch[rows])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Return ``token_ids``, their ``packed`` bytes and the ``decoded`` text in one pass."""

        def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
            ids = self._coder.value.encode(texts)
            columns = [ids, arrays.pack_token_ids(ids), self._coder.value.decode(ids)]
            return pa.StructArray.from_arrays(
                columns, ["token_ids", "packed", "decoded"]
            )

        return map_texts(
            encode_and_decode,
            "token_ids array<int>, packed binary, decoded string",
            text,
        )


def compile_lexicon(
    docs: DataFrame, tokenizer_json: str, max_words: int = LEXICON_WORDS
) -> Lexicon:
    """Compile a lexicon of up to ``max_words`` most frequent words. ``docs`` may be empty.

    ``tokenizer_json`` is the content of a ``tokenizers`` file for BPE within lowercase words.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    splitter = WordSplitter(config)
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or config["decoder"]
    ):
        raise ValueError("only plain BPE models without a decoder are supported")
    rules = parse_merge_rules(model)
    words = _frequent_words(docs, splitter, max_words)
    entries = dict(zip(words.to_pylist(), rules.encode(words).to_pylist()))
    entries |= {token: [token_id] for token, token_id in splitter.special_ids.items()}
    lexicon = compile_words((word.encode(), ids) for word, ids in entries.items())

    vocab = model["vocab"] | splitter.special_ids
    tokens = np.full(max(vocab.values()) + 1, "", object)
    tokens[list(vocab.values())] = list(vocab)
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'lexicon')}.arrow"
    contents = _serialize_to_arrow(
        lexicon._asdict() | rules._asdict() | {"tokens": tokens}
    )
    spark.sparkContext.addFile(write_bytes(spark, path, contents))
    return Lexicon(broadcast(spark, _EncoderState(path.rpartition("/")[2], splitter)))


def _frequent_words(
    docs: DataFrame, splitter: WordSplitter, max_words: int
) -> pa.Array:
    """Return up to ``max_words`` of the most frequent words in ``docs``.

    Latin-script pieces are split before the shuffle, so "Word", "word," and "word" pre-aggregate to
    one key. Other scripts are much slower to split, so their pieces are deduplicated first.
    """
    piece_counts = count_items(docs, arrays.split_words, "string", splitter.split_latin)
    words = explode(map_texts(splitter.split, "array<string>", "item")).alias("item")
    counts = (
        piece_counts.select(words, "count")
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    return (
        most_frequent(cut_lineage(counts), max_words).toArrow()["item"].combine_chunks()
    )


def _serialize_to_arrow(columns: dict[str, np.ndarray]) -> bytes:
    """Serialize arrays as a single-row Arrow IPC file that supports zero-copy reads."""
    row = pa.record_batch(
        {n: arrays.to_list_array(pa.array(a), [len(a)]) for n, a in columns.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, row.schema) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()
