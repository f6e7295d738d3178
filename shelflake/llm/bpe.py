"""Distributed byte-level BPE that encodes each distinct word once across the cluster.

1. Documents are grouped into blocks of a few megabytes and split into words (pre-tokens). Each
   block is dictionary-encoded into its distinct words and a dictionary index per position.
2. The words are hash-partitioned, so all occurrences of a word are encoded by the same task.
3. The token ids are joined back to their blocks and reassembled in position order.

A word is shuffled once per block regardless of its frequency, which avoids hot keys. The words sent
from one block to one task form a single compressed row (a packet), and positions are never
shuffled. Each task's encoding cache is bounded; once it is full, a rare word may be re-encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, monotonically_increasing_id

from shelflake.llm.corpus import materialize_bucketed, sanitize_text
from shelflake.llm.text_arrays import (
    Batches,
    blocks,
    blockwise_udf,
    split_bytes,
    flatten_bytes,
    make_list_array,
    map_batches,
    lengths_to_offsets,
)
from shelflake.llm.vocabulary import ID_LIST_TYPE, WordEncodingCache, read_vocabulary
from shelflake.operators.columns import collect_sorted_structs
from shelflake.operators.lookup import get_shuffle_partitions

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 8 << 20

# With more tasks, packets would shrink to about one word each. These tasks stream their input.
MAX_WORD_TASKS = 4096

# ``content`` holds word bytes before encoding and token ids after.
_PACKET_SCHEMA = "task int, lengths binary, content binary"
_PACKET_LIST_TYPE = pa.list_(
    pa.struct({"task": "int32", "lengths": "binary", "content": "binary"})
)
_PACKED_BYTES_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 1 << 18

# Libraries disagree on whether the newest Unicode characters are letters. A text containing one
# is shuffled as a single word and split by tiktoken in the encoding task.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_WHOLE_WORD_PATTERN = "(?s).+"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file. A rank is both token id and merge priority."""
    lines = (line.split() for line in read_vocabulary(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs_df``, returning its ``doc_id`` and the ``ids`` of its full text.

    Each match of ``pattern``, which must not contain capture groups, is encoded independently.
    There are no special tokens. Null and empty texts produce no ids. ``doc_id`` is only passed
    through, so it may be null or duplicated; other columns are ignored. ``decode_again`` adds a
    ``decoded`` column, equal to the output of ``decode``, in the same pass.
    """
    spark = docs_df.sparkSession
    num_tasks = min(get_shuffle_partitions(spark), MAX_WORD_TASKS)
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    blocks_df = map_batches(
        texts_df,
        partial(_split_blocks, pattern, num_tasks, block_bytes),
        f"doc_ids array<{id_type}>, word_counts array<int>, positions binary, "
        f"tasks binary, packets array<struct<{_PACKET_SCHEMA}>>",
    )
    blocks_df = blocks_df.withColumn("block", monotonically_increasing_id())
    blocks_df = materialize_bucketed(blocks_df, "block", "word_blocks")

    encode_words = partial(
        _encode_packets, pattern, spark.sparkContext.broadcast(dict(ranks))
    )
    packets_df = blocks_df.select("block", inline("packets")).repartitionById(
        num_tasks, col("task")
    )
    encoded_df = (
        map_batches(packets_df, encode_words, f"block bigint, {_PACKET_SCHEMA}")
        .groupBy("block")
        .agg(collect_sorted_structs("task", "lengths", "content").alias("packets"))
    )
    joined_df = blocks_df.drop("packets").join(
        encoded_df.hint("merge"), "block", "left"
    )
    schema = f"doc_id {id_type}, ids array<int>"
    if not decode_again:
        return map_batches(joined_df, _reassemble, schema)
    token_table = _broadcast_token_table(spark, ranks)

    def reassemble_and_decode(batches: Batches) -> Batches:
        for batch in _reassemble(batches):
            yield batch.append_column(
                "decoded", _join_tokens(token_table, batch["ids"])
            )

    return map_batches(joined_df, reassemble_and_decode, f"{schema}, decoded binary")


def decode(
    spark: SparkSession, ids: Column | str, ranks: Mapping[bytes, int]
) -> Column:
    """Decode an array of token ids to bytes using a map-side join with the token table.

    The result is null if the array is null or contains a null or unknown id.
    """
    token_table = _broadcast_token_table(spark, ranks)
    return blockwise_udf(partial(_join_tokens, token_table), "binary")(ids)


def _broadcast_token_table(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Broadcast:
    table = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)}
    )
    return spark.sparkContext.broadcast(table)


def _join_tokens(table: Broadcast, id_lists: pa.ListArray) -> pa.Array:
    tokens = table.value["token"].take(
        pc.index_in(id_lists.flatten(), table.value["id"])
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        id_lists.is_valid(), pc.binary_join(make_list_array(offsets, tokens), b""), None
    )


def _split_blocks(
    pattern: str, tasks: int, block_bytes: int, batches: Batches
) -> Batches:
    pretokenize = regex.compile(pattern).findall
    for batch in batches:
        for block in blocks(batch["text"], block_bytes):
            docs = batch[block]
            words = [
                pa.array([text] if has_unassigned else pretokenize(text), pa.string())
                for text, has_unassigned in _flag_unassigned_chars(docs["text"])
            ]
            dict_array = pa.concat_arrays(words).dictionary_encode()
            task_ids = _hash_words(dict_array.dictionary) % tasks
            block_offsets = np.array([0, len(docs)])
            yield pa.record_batch(
                {
                    "doc_ids": make_list_array(block_offsets, docs["doc_id"]),
                    "word_counts": make_list_array(
                        block_offsets, pa.array(map(len, words), pa.int32())
                    ),
                    "positions": [_compress_ints(dict_array.indices.to_numpy())],
                    "tasks": [_compress_ints(task_ids)],
                    "packets": pa.array(
                        [_build_packets(dict_array.dictionary, task_ids)],
                        _PACKET_LIST_TYPE,
                    ),
                }
            )


def _flag_unassigned_chars(texts: pa.Array) -> Iterator[tuple[str, bool]]:
    flags = pc.match_substring_regex(texts, _UNASSIGNED_CHAR_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return zip(texts.to_pylist(), flags.tolist())


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, words.cast(pa.binary()).to_pylist()), np.int64
    )


def _build_packets(
    words: pa.Array, task_ids: np.ndarray
) -> list[tuple[int, bytes, bytes]]:
    """Pack each task's words in dictionary order, so their indices need not be shuffled."""
    order = np.argsort(task_ids, kind="stable")
    unique_task_ids, starts = np.unique(task_ids[order], return_index=True)
    packets = []
    for task_id, word_indices in zip(
        unique_task_ids.tolist(), np.split(order, starts[1:])
    ):
        data, offsets = flatten_bytes(words.take(word_indices))
        packets.append(
            (task_id, _compress_ints(np.diff(offsets)), zstandard.compress(data))
        )
    return packets


def _encode_packets(pattern: str, ranks: Broadcast, batches: Batches) -> Batches:
    @cache
    def get_encoder(needs_split: bool) -> tiktoken.Encoding:
        split_pattern = pattern if needs_split else _WHOLE_WORD_PATTERN
        return tiktoken.Encoding(
            "", pat_str=split_pattern, mergeable_ranks=ranks.value, special_tokens={}
        )

    def encode_words(words: pa.Array) -> pa.ListArray:
        flagged = _flag_unassigned_chars(words.cast(pa.string()))
        return pa.array(
            (get_encoder(flag).encode_ordinary(word) for word, flag in flagged),
            ID_LIST_TYPE,
        )

    word_cache = WordEncodingCache(encode_words)
    for batch in batches:
        for block in blocks(batch["content"], _PACKED_BYTES_PER_BATCH):
            packets = batch[block]
            lengths = [_decompress_ints(packed) for packed in packets["lengths"]]
            data = b"".join(map(zstandard.decompress, packets["content"].to_pylist()))
            ids = word_cache.ids_of(
                split_bytes(data, lengths_to_offsets(np.concatenate(lengths)))
            )
            ids_by_packet = [
                ids[start:stop]
                for start, stop in pairwise(lengths_to_offsets(list(map(len, lengths))))
            ]
            yield pa.record_batch(
                {
                    "block": packets["block"],
                    "task": packets["task"],
                    "lengths": [
                        _compress_ints(id_lists.value_lengths().to_numpy())
                        for id_lists in ids_by_packet
                    ],
                    "content": [
                        _compress_ints(id_lists.flatten().to_numpy())
                        for id_lists in ids_by_packet
                    ],
                }
            )


def _reassemble(batches: Batches) -> Batches:
    for batch in batches:
        column_names = ("doc_ids", "word_counts", "positions", "tasks", "packets")
        for doc_ids, word_counts, positions, tasks, packets in zip(
            *batch.select(column_names).columns
        ):
            ids_by_word = _order_ids_by_slot(packets.values, _decompress_ints(tasks))
            word_indices = make_list_array(
                lengths_to_offsets(word_counts.values.to_numpy()),
                _decompress_ints(positions),
            )
            for block in blocks(word_indices, _WORDS_PER_BATCH):
                encoded_words = ids_by_word.take(word_indices[block].flatten())
                doc_offsets = lengths_to_offsets(
                    word_indices[block].value_lengths().to_numpy()
                )
                ids = make_list_array(
                    encoded_words.offsets.to_numpy()[doc_offsets], encoded_words.values
                )
                yield pa.record_batch({"doc_id": doc_ids.values[block], "ids": ids})


def _order_ids_by_slot(
    packets: pa.StructArray | None, task_ids: np.ndarray
) -> pa.ListArray:
    if packets is None:
        return pa.array([], ID_LIST_TYPE)
    lengths, ids = (
        np.concatenate(list(map(_decompress_ints, packets.field(name))))
        for name in ("lengths", "content")
    )
    shuffle_order = np.argsort(task_ids, kind="stable")
    return make_list_array(lengths_to_offsets(lengths), ids).take(
        np.argsort(shuffle_order)
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, splitting them into byte planes first because most are small."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        4, -1
    )
    return byte_planes.T.ravel().view("<i4")
