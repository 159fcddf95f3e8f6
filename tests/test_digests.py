"""Tests for file digests, including a reference polynomial hash and skipping unchanged files during ingestion."""

import os

import pytest

from tests.support.assertions import collect_rows
from tests.support.csv_files import EDGE_CASE_FILES, write_files
from tests.support.datasets import METER_HEADER, METER_LINE
from tests.support.settings import query_settings
from tests.support.tables import column
from tripclock.plans import preparation
from tripclock.sources import digests, files

# Near-duplicate file contents, most with the same size and the same lines or chunks.
SIMILAR_CONTENTS = [
    "a,b\n1,2\n",
    "a,b\r1,2\r",
    "a,b\r\n1,2",
    "a,b\n1,2",
    "\ufeffa,b\n1,2",
    "1,2\na,b\n",
    "a,b\n1,3\n",
]
SIMILAR_CONTENTS += [
    "x,y,y,x",
    "y,x,x,y",
    "x,y,y,x,",
    ",x,y,y,x",
    ",",
    ",,",
    "\ufeff",
    "\n",
    "",
]


def collect_digests(spark, folder, known_files=None) -> dict[str, str]:
    return dict(
        collect_rows(
            digests.list_files_with_digests(spark, str(folder), known_files).select(
                "file_name", "digest"
            )
        )
    )


def test_digests_match_only_for_identical_content_regardless_of_partitioning(
    spark, tmp_path
):
    contents = {
        **EDGE_CASE_FILES,
        **{f"{number}.csv": content for number, content in enumerate(SIMILAR_CONTENTS)},
    }
    contents |= {f"copies/{name}": content for name, content in contents.items()}
    write_files(tmp_path, contents)
    unsplit_digests = collect_digests(spark, tmp_path)
    with query_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "7001",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert collect_digests(spark, tmp_path) == unsplit_digests
    pairs = {(content, unsplit_digests[name]) for name, content in contents.items()}
    assert (
        len(pairs) == len(set(contents.values())) == len(set(unsplit_digests.values()))
    )


def test_merged_partial_sums_match_reference_polynomial_hash(spark, tmp_path):
    chunks = [str(number**2) for number in range(700)]
    write_files(tmp_path, {"a.csv": ",".join(chunks)})
    hashes = collect_rows(
        column(spark, "piece string", chunks).selectExpr(
            "xxhash64(0, piece)", "xxhash64(1, piece)"
        )
    )
    expected = f"{len(','.join(chunks)):X}-"
    for lane, base in enumerate(digests.BASES):
        values = (
            hash_pair[lane // 2] >> 32 * (lane % 2) & digests.PRIME
            for hash_pair in hashes
        )
        expected += f"{sum(value * base**position for position, value in enumerate(values)) % digests.PRIME:08x}"
    with query_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_digests(spark, tmp_path) == {"a.csv": expected}


@pytest.mark.parametrize("picked", [1000, 0], ids=["by path", "by time"])
def test_skips_files_with_unchanged_metadata(spark, tmp_path, monkeypatch, picked):
    monkeypatch.setattr(files, "PICKED_FILES", picked)
    write_files(tmp_path, {"old.csv": "a,b"})
    os.utime(tmp_path / "old.csv", (1e9, 1e9))
    known_files = digests.list_files_with_digests(spark, str(tmp_path))
    write_files(tmp_path, {"new ü+%.csv": "a,b"})
    current_files = digests.list_files_with_digests(spark, str(tmp_path), known_files)
    assert current_files.select("digest").distinct().count() == 1
    scanned = files.read_pieces(spark, str(tmp_path)).where(
        files.build_file_filter(current_files.where("was_read"))
    )
    assert scanned.rdd.getNumPartitions() == scanned.count() == 1


def test_raises_when_file_changes_during_job(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "a,b"})
    listed_files = digests.list_files_with_digests(spark, str(tmp_path))
    digests.require_unchanged(str(tmp_path), listed_files)
    write_files(tmp_path, {"a.csv": "a,b,c"})
    with pytest.raises(OSError, match="a.csv changed"):
        digests.require_unchanged(str(tmp_path), listed_files)


def test_touched_file_keeps_ids_and_split_while_modified_file_gets_new_ids(
    spark, store, tmp_path
):
    runs = []
    for mtime_offset, line in enumerate(
        [METER_LINE, METER_LINE, METER_LINE.replace(",1,", ",2,")]
    ):
        write_files(
            tmp_path / "meter_lines", {"a.csv": f"{METER_HEADER}\n{line}\n{line}"}
        )
        os.utime(
            tmp_path / "meter_lines" / "a.csv", (1e9 + mtime_offset, 1e9 + mtime_offset)
        )
        runs.append(
            sorted(
                collect_rows(
                    preparation.prepare_meter_training(spark, str(tmp_path), store.root)
                )
            )
        )
    assert runs[0] == runs[1]
    assert [[(trip[0], trip[3]) for trip in trips] for trips in runs[1:]] == [
        [(2, 1), (3, 1)],
        [(5, 2), (6, 2)],
    ]


@pytest.mark.parametrize("chosen", [None, "3"])
def test_listing_many_subfolders_limits_parallelism_and_restores_config(
    spark, tmp_path, chosen
):
    sc = spark.sparkContext
    file_count = 40 + 4 * sc.defaultParallelism
    tracker = sc.statusTracker()
    write_files(tmp_path, {f"{n}/trips.csv": "line" for n in range(file_count)})
    session = spark.newSession()
    if chosen:
        session.conf.set(files.LISTING_PARALLELISM_SETTING, chosen)
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        dfs = [
            read(session, str(tmp_path))
            for read in (files.list_files, files.read_pieces)
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert task_counts == [int(chosen or sc.defaultParallelism)] * 2
    assert [df.count() for df in dfs] == [file_count, file_count]
    assert session.conf.get(files.LISTING_PARALLELISM_SETTING, None) == chosen
