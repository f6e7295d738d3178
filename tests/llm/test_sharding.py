"""Test shard assignment and the lookup table's balance and stability."""

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from shelflake.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.corpora import corpus, make_edge_case_documents, with_clashing_columns
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 2), (7, 7), (10, 1009), (256, 65_537)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(shard_names(shards), size))
    assert len(slot_counts) == shards
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_adding_a_shard_reassigns_few_slots():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    assert sum(old != new for old, new in zip(before, after)) < 0.03 * len(before)


def test_lookup_table_ignores_shard_name_order_and_duplicates():
    assert build_lookup_table("abc", 101) == build_lookup_table("cabba", 101)


@pytest.mark.parametrize(
    ("shards", "size"), [("", 7), ("a", 1), ("ab", 49), ("abc", 2), ("a", 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark, capsys):
    docs = spark.range(20_000).toDF("doc_id")
    sharded_df = assign_shards(docs, "abcd", table_size=101)
    lookup_table = build_lookup_table("abcd", 101)
    sharded_rows = sharded_df.withColumn("hash", xxhash64("doc_id")).collect()
    assert all(row.shard == lookup_table[row.hash % 101] for row in sharded_rows)
    assert min(Counter(row.shard for row in sharded_rows).values()) > 4700
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_write_shards_preserves_all_rows(spark, tmp_path, docs):
    input_df = with_clashing_columns(corpus(spark, docs))
    written_df = write_shards(input_df, f"{tmp_path}/out", shard_names(3))
    assert_same_rows(written_df, assign_shards(input_df, shard_names(3)))
    assert_same_rows(written_df.drop("slot", "shard"), input_df.drop("slot", "shard"))
    assert len(list(tmp_path.glob("out/shard=*"))) == (3 if docs else 0)
