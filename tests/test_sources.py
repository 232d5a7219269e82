"""Tests for reading input folders and publishing tables."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gleanery import settings
from gleanery.sources import storage
from gleanery.sources.arrivals import ArrivalColumns
from gleanery.sources.csv_files import parse_data_records, read_folder_chunks
from gleanery.sources.folders import TextFolder
from gleanery.sources.storage import Folder
from gleanery.sources.store import TableStore
from tests.brute_force.sales import parse_export
from tests.comparing import assert_same_rows
from tests.files import write_files


def ids(store, table):
    return sorted(row.id for row in store.read(table).collect())


@pytest.mark.parametrize("chunk_files", ["1000", "3"])
def test_text_folder_reads_all_files_matching_suffix(
    spark, tmp_path, configure, chunk_files
):
    configure({settings.LISTING_CHUNK_FILES.name: chunk_files})
    expected = {
        "a.txt": "é\r\n",
        "empty.txt": "",
        "_under.txt": "u",
        ".dot.txt": "",
        "b c+%41[1].txt": "odd name",
    }
    expected |= {
        "scan 10:30.txt": "colon",
        "_a:b.txt": "both",
        "c:.txt": "",
        "x; isDirectory=true; é.txt": "x",
    }
    ignored = dict.fromkeys(
        [
            "upper.TXT",
            "a.txt.bak",
            "year=2025/nested.txt",
            "sync 10:30.log",
            "sub.txt/b.txt",
        ],
        "x",
    )
    folder = TextFolder(
        spark, write_files(tmp_path / "in [box]", expected | ignored), ".txt"
    )
    assert_same_rows(folder.texts().select("source_file", "content"), expected.items())
    assert sorted(row.source_file for row in folder.names().collect()) == sorted(
        expected
    )


def test_only_hidden_and_empty_files_are_listed_outside_the_scan(
    spark, tmp_path, monkeypatch
):
    listed_names = []
    original_listing = Folder.listing

    def spy_listing(*args, **kwargs):
        for entries in original_listing(*args, **kwargs):
            listed_names.extend(name for name, _ in entries)
            yield entries

    monkeypatch.setattr(Folder, "listing", spy_listing)
    skipped_by_scan = {
        "empty.txt": "",
        "_under.txt": "u",
        "_a=b.txt": "ab",
        "_metadata.txt": "m",
        ".txt": "",
    }
    files = {f"{length}.txt": "x" * length for length in range(1, 21)} | skipped_by_scan
    folder = TextFolder(spark, write_files(tmp_path, files), ".txt")
    assert sorted(listed_names) == sorted(skipped_by_scan)
    assert (folder.count, folder.largest) == (25, 20)
    assert_same_rows(
        folder.files.select("source_file", "length"),
        [(name, len(files[name])) for name in files],
    )
    assert_same_rows(folder.texts().select("source_file", "content"), files.items())


def test_small_files_are_listed_once_and_packed_into_few_partitions(
    spark, tmp_path, monkeypatch
):
    calls, original_listing = [], Folder.listing
    monkeypatch.setattr(
        Folder,
        "listing",
        lambda *args, **kwargs: calls.append(1) or original_listing(*args, **kwargs),
    )
    files = {f"{number}.txt": str(number) for number in range(640)}
    texts_df = TextFolder(spark, write_files(tmp_path, files), ".txt").texts()
    assert_same_rows(texts_df.select("source_file", "content"), files.items())
    assert (len(calls), texts_df.rdd.getNumPartitions()) == (
        1,
        spark.sparkContext.defaultParallelism,
    )


def test_invalid_utf8_bytes_are_replaced_on_read(spark, tmp_path):
    # Deliberately corrupted synthetic content.
    (tmp_path / "latin.txt").write_bytes(b"caf\xe9")
    assert (
        TextFolder(spark, tmp_path, ".txt").texts().first().content
        == "caf\N{REPLACEMENT CHARACTER}"
    )


def test_large_csv_files_are_read_in_parallel_chunks(spark, tmp_path, configure):
    configure(
        {
            settings.WHOLE_FILE_BYTES.name: "200",
            "spark.sql.files.maxPartitionBytes": "1500",
        }
    )
    rng = random.Random(0)
    cells = [
        "plain",
        '27"',
        "",
        '"a;b"',
        '"two\r\nlines"',
        '"\n\n;""\n"',
        '" ;\nx"',
        '"""\n"',
    ]
    body = "\r\n".join(";".join(rng.choices(cells, k=3)) for _ in range(300))
    files = {
        "large.csv": f"\ufeffa;b;c\r\n{body}",
        "late.csv": "\n" * 300 + "a,b\n1,2",
        "small.csv": "a|b\n1|2",
    }
    files |= {"_hidden.csv": files["large.csv"], "at 10:30.csv": "a,b\n" * 60}
    chunks_df = read_folder_chunks(
        TextFolder(spark, write_files(tmp_path, files), ".csv"), block_lines=3
    )
    expected = [
        (name, row_no, row)
        for name in files
        for row_no, row in enumerate(parse_export(files[name])[2])
        if row_no
    ]
    assert_same_rows(parse_data_records(chunks_df), expected)
    assert chunks_df.where("source_file = 'large.csv'").count() > 50
    assert chunks_df.where("source_file = '_hidden.csv'").count() > 10


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit("first") as commit:
        commit.append("log", spark.range(2))
        commit.replace("state", spark.range(1))
    with pytest.raises(PySparkException), store.commit("second") as commit:
        commit.append("log", spark.range(2, 4))
        commit.replace(
            "state", spark.range(1).selectExpr("bigint(raise_error('disk full')) as id")
        )
    reopened = TableStore(spark, tmp_path)
    assert (reopened.batches, ids(reopened, "log"), ids(reopened, "state")) == (
        ["first"],
        [0, 1],
        [0],
    )


def test_only_specified_partitions_are_overwritten(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    partition_expr = col("id") % 3
    with store.commit("first") as commit:
        commit.append("numbers", spark.range(6), partition_by=partition_expr)
    unchanged_folders = store.folders("numbers", [0])
    with store.commit("second") as commit:
        commit.replace_partitions(
            "numbers", spark.range(10, 11), partition_expr, [1, 2]
        )
    assert (ids(store, "numbers"), store.folders("numbers", [0])) == (
        [0, 3, 10],
        unchanged_folders,
    )
    with pytest.raises(ValueError, match="partitioning"), store.commit(
        "third"
    ) as commit:
        commit.append("numbers", spark.range(6), partition_by=col("id") % 2)


def test_rows_are_applied_exactly_once_including_late_arrivals(
    spark, tmp_path, either_size
):
    log_df = spark.range(6).selectExpr(
        "id",
        "make_timestamp(2025, array(3, 5, 5, 1, 5, 4)[id], 15, 0, 0, 0) as arrived",
    )
    store = TableStore(spark, tmp_path)
    arrivals = ArrivalColumns("id", "arrived")
    applied_ids = []
    for row_count in (3, 6, 6):
        for name, batch_df in arrivals.changed_quarters(
            log_df.where(col("id") < row_count), store
        ):
            with store.commit(name) as commit:
                applied_ids.append(
                    sorted(
                        row.id
                        for row in arrivals.claim(
                            batch_df, batch_df, store, commit
                        ).collect()
                    )
                )
    assert applied_ids == [[0], [1, 2], [3], [4, 5]]


def test_published_table_path_contains_only_latest_successful_run(spark, tmp_path):
    with TableStore(spark, tmp_path).publish() as run:
        for name in ("numbers", "leftovers", "of_another_job"):
            run.replace(name, spark.range(3))
    with pytest.raises(PySparkException), TableStore(spark, tmp_path).publish() as run:
        run.replace("numbers", spark.range(9))
        run.replace(
            "leftovers",
            spark.range(1).selectExpr("bigint(raise_error('disk full')) as id"),
        )
    assert pq.read_table(tmp_path / "numbers")["id"].to_pylist() == [0, 1, 2]
    with TableStore(spark, tmp_path).publish() as run:
        run.replace("numbers", spark.range(5, 6))
        run.withdraw("leftovers")
    assert pq.read_table(tmp_path / "numbers")["id"].to_pylist() == [5]
    assert (
        (tmp_path / "leftovers").exists(),
        ids(TableStore(spark, tmp_path), "of_another_job"),
    ) == (False, [0, 1, 2])
    assert pq.read_table(tmp_path / "_earlier/000002/leftovers").num_rows == 3


def test_unused_folders_returns_unreferenced_table_folders(spark, tmp_path):
    store = TableStore(spark, write_files(tmp_path, {"notes/own.txt": ""}))
    partition_expr = col("id") % 2
    with store.commit("first") as commit:
        commit.append("numbers", spark.range(4), partition_by=partition_expr)
        commit.replace("state", spark.range(1))
    superseded_folders = store.folders("numbers", [1]) + store.folders("state")
    assert store.unused_folders() == []
    with store.commit("second") as commit:
        commit.replace_partitions("numbers", spark.range(1, 2), partition_expr, [1])
        commit.replace("state", spark.range(2))
    assert store.unused_folders() == superseded_folders


def test_writer_with_stale_snapshot_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    stale_writer = TableStore(spark, tmp_path)
    with first_writer.publish() as run:
        run.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError), stale_writer.publish() as run:
        run.replace("numbers", spark.range(2))
    assert ids(TableStore(spark, tmp_path), "numbers") == [0]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    rows = [
        (" padded ", None),
        ("", 1),
        ('a,"b"\\', 2),
        ("two\nlines", 3),
        ("#収納", 4),
    ]
    store = TableStore(spark, tmp_path)
    with store.publish() as run:
        run.replace(
            "texts", spark.createDataFrame(rows, "text string, number int"), file_format
        )
    assert_same_rows(store.read("texts"), rows)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage._local_checkpoint_dir(master)
