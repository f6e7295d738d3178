"""Tests for journals, scratch storage, the landing folder and CSV exports."""

from itertools import product
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from shelflake.plans import legacy
from shelflake.sources import journal, landing, replay, scratch
from shelflake.sources.exports import csv_writer, read_csv
from shelflake.sources.files import Folder
from shelflake.sources.journal import Journal, UpsertTable
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.odd_rows import EDGE_CASE_TEXTS, make_edge_case_files
from tests.support.tables import INPUT_SCHEMAS, INT, TEXT, make_df

ENTRY_SCHEMA = "key string, value int"


def make_entries_df(spark, **entries):
    rows = [{"key": key, "value": value} for key, value in entries.items()]
    return make_df(spark, {"key": TEXT, "value": INT}, rows)


def test_replayed_commit_is_idempotent(spark, tmp_path):
    table = Journal(spark, tmp_path, ENTRY_SCHEMA)
    assert table.read().isEmpty()
    table.commit(make_entries_df(spark, a=1), number=0)
    table.commit(make_entries_df(spark, a=1), number=0)
    table.commit(make_entries_df(spark, b=2), number=1)
    assert collect_sorted_values(table.read(), "value") == [1, 2]


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ENTRY_SCHEMA, ["key"])
    table.commit(make_entries_df(spark, a=1))
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "int(if(id = 1, raise_error('stop'), 5)) value"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.commit(failing_df)
    assert collect_rows(table.read()) == [{"key": "a", "value": 1}]


def test_snapshots_preserve_upserts_and_limit_commits_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "COMMITS_PER_SNAPSHOT", 3)
    table = UpsertTable(spark, tmp_path, ENTRY_SCHEMA, ["key"])
    for commit_number, key in enumerate("abacab"):
        table.commit(make_entries_df(spark, **{key: commit_number}), commit_number)
        assert len(table.commits()) <= 3
    assert dict(table.read().collect()) == {"a": 4, "b": 5, "c": 3}
    assert table.next_number() == 6


def test_scratch_data_is_stored_in_shared_folder(spark):
    shared_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert (
        Path(urlparse(scratch.create_scratch_folder(spark, "test")).path).parent
        == shared_dir
    )
    assert (
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parent == shared_dir
    )


def test_cluster_without_shared_folder_raises():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(mock_spark, "test")


def test_move_does_not_overwrite_target(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_marker("a")
    folder.create_marker("b")
    with pytest.raises(FileExistsError):
        folder.move("a", "b")
    assert folder.names() == ["a", "b"]


def test_archived_files_round_trip_through_filesystem(spark, tmp_path):
    archive_df = make_df(spark, INPUT_SCHEMAS["landing_files"], make_edge_case_files())
    folder = replay.unpack_landing_files(archive_df, tmp_path / "a folder")
    actual_df = landing.read_files(landing.list_files(spark, folder), folder)
    eligible_df = archive_df.filter(landing.is_landing_csv(col("file_path")))
    assert all(
        (tmp_path / "a folder" / row.file_path).is_file()
        for row in eligible_df.collect()
    )
    assert_same_rows(actual_df, eligible_df.drop("modified_at"))


@pytest.mark.parametrize("piece_bytes", [1, 700])
def test_chunked_reads_match_whole_file_records(spark, tmp_path, piece_bytes):
    archive_df = make_df(spark, INPUT_SCHEMAS["landing_files"], make_edge_case_files())
    archive_df = archive_df.filter(landing.is_landing_csv(col("file_path")))
    folder = replay.unpack_landing_files(archive_df, tmp_path)
    chunks_df = landing.read_files(
        landing.list_files(spark, folder), folder, piece_bytes
    )
    assert_same_rows(
        *(
            landing.parse_raw_records(landing.with_header(df))
            for df in (chunks_df, archive_df)
        )
    )

    file_partitions = (
        chunks_df.select("file_path", spark_partition_id()).distinct().collect()
    )
    assert sum(row.file_path == "data/odd.csv" for row in file_partitions) > 4


def test_unpacking_prevents_path_traversal(spark, tmp_path):
    traversal_file = {
        **make_edge_case_files()[0],
        "file_path": "data/../../escaped.csv",
    }
    replay.unpack_landing_files(
        make_df(spark, INPUT_SCHEMAS["landing_files"], [traversal_file]),
        tmp_path / "root",
    )
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


def test_edge_case_titles_round_trip_through_csv(spark, tmp_path):
    special_char_titles = [
        "".join(chars) for chars in product(' ,"\\#\n\r\0', repeat=3)
    ]
    titles = EDGE_CASE_TEXTS["title"] + special_char_titles
    rows = [{"place": i, "title": title} for i, title in enumerate(titles)]
    csv_writer(make_df(spark, {"place": INT, "title": TEXT}, rows)).save(
        f"{tmp_path}/out"
    )
    assert_same_rows(read_csv(spark, f"{tmp_path}/out"), rows)


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_exports_with_spaces_in_headers_are_cleaned(spark, tmp_path):
    # The mojibake rupee sign is synthetic test data.
    text = 'Title,Number of Reviews,MRP,Bought Last Month\n"Pad, 2 m","1,200","â‚¹2,499",1.5k+\n'
    (tmp_path / "pads.csv").write_text(text, encoding="utf-8")
    (row,) = legacy.clean_exports(legacy.read_exports(spark, str(tmp_path))).collect()
    assert (row.export_file, row.title, row.product_id) == (
        "pads.csv",
        "Pad, 2 m",
        None,
    )
    assert (row.number_of_reviews, row.mrp, row.bought_last_month_numeric) == (
        1200,
        2499,
        1500,
    )
