"""Token ids stored as ORC files, for parallel scans and document point lookups.

``<path>/tokens`` holds one row per document, in ascending ``doc_id`` order within and across its
files. ORC run-length encodes the integers and splits the files into stripes, which Spark reads in
parallel. Each row group has an index entry and a Bloom filter on ``doc_id``, so a lookup skips
stripes and row groups that cannot contain the id. ``<path>/parts`` stores the starting token offset
of each file and is written last.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from shelflake.llm.corpus import sanitize_text
from shelflake.llm.text_arrays import Batches, blocks, map_batches
from shelflake.llm.text_encoder import BYTES_PER_BATCH, make_cached_encoder_factory
from shelflake.operators.lookup import attach
from shelflake.operators.running import with_offset

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000


def write_token_table(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    special_as_text: bool = False,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each text in full, append ``end_id``, and write the table to a new directory.

    Null and empty texts encode to just the end id. Every row is written, including duplicates.
    Rows are sorted by ``doc_id``, nulls last, with a hash of the text as the tiebreaker. Other
    columns are ignored. See ``TextEncoder`` for ``special_as_text``.
    """
    spark = docs.sparkSession
    get_encoder = make_cached_encoder_factory(spark, tokenizer_file, special_as_text)

    def encode_partition(batches: Batches) -> Batches:
        token_offset = 0
        for batch in batches:
            for block in blocks(batch["text"], BYTES_PER_BATCH):
                ids = get_encoder().encode(batch["text"][block], end_id)
                starts = ids.offsets.to_numpy()[:-1].astype("int64") + token_offset
                columns = [batch["doc_id"][block], starts, ids.value_lengths(), ids]
                yield pa.record_batch(
                    columns, ["doc_id", "start_in_part", "n_tokens", "ids"]
                )
                token_offset += len(ids.values)

    # Sort before encoding: texts are smaller than their ids, and a range shuffle reads input twice.
    sort_keys = [col("doc_id").asc_nulls_last(), col("digest")]
    texts = docs.select("doc_id", "text", xxhash64("text").alias("digest"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start_in_part bigint, n_tokens int, ids array<int>"
    tokens = map_batches(
        sorted_texts.select("doc_id", sanitize_text().alias("text")),
        encode_partition,
        schema,
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
    }
    tokens.withColumn("part", spark_partition_id()).write.options(**options).orc(
        f"{path}/tokens"
    )
    _write_part_starts(spark, path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The token ids are not shuffled.
    """
    tokens = spark.read.orc(f"{path}/tokens")
    partition_offsets = spark.read.orc(f"{path}/parts")
    # The lookup has one row per writer shuffle partition; its size is checked before broadcasting.
    joined = attach(tokens, partition_offsets, ["part"], spread_by="start_in_part")
    start = col("part_start") + col("start_in_part")
    return joined.select(
        "doc_id", start.alias("start"), col("n_tokens").cast("bigint"), "ids"
    )


def _write_part_starts(spark: SparkSession, path: str) -> None:
    sizes = (
        spark.read.orc(f"{path}/tokens")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    offsets = with_offset(sizes, [], ["part"], col("size"))
    offsets.select("part", col("offset").alias("part_start")).write.orc(f"{path}/parts")
