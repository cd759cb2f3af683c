from datetime import date

import pytest
from pyspark.sql.functions import desc

from groundswell import Period
from groundswell.jobs.maintenance import compact
from groundswell.schemas import DELIVERY_SCHEMA, POST_SCHEMA
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.keyed import DedupWriter, UpsertTable
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import LoadId, Table, open_table
from tests.builders import MICROSECOND, at, make_dataframe, make_post
from tests.compare import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def lake(spark, tmp_path):
    table = LakeTable(spark, f"{tmp_path}/a lake", DELIVERY_SCHEMA, "created_at")
    timestamps = {
        "first": at(0),
        "edge": at(days=1) - MICROSECOND,
        "second": at(days=1),
        "third": at(days=2),
    }
    table.append(
        make_dataframe(
            spark,
            [make_post(text, created_at) for text, created_at in timestamps.items()],
        )
    )
    return table


def collect_texts(df):
    return {text for (text,) in collect_sorted_tuples(df, "text")}


def test_rows_are_partitioned_by_utc_date(lake):
    assert collect_sorted_tuples(
        lake.read([date(2024, 3, 4)]), "lake_date", "text"
    ) == [
        (date(2024, 3, 4), "edge"),
        (date(2024, 3, 4), "first"),
    ]


def test_read_period_splits_adjacent_periods_and_prunes_partitions(lake):
    earlier_df = lake.read_period(Period(at(0), at(days=1)))
    later_df = lake.read_period(Period(at(days=1), at(days=9)))
    assert (collect_texts(earlier_df), collect_texts(later_df)) == (
        {"first", "edge"},
        {"second", "third"},
    )
    assert all("lake_date=2024-03-04" in path for path in earlier_df.inputFiles())


def test_replace_period_preserves_rows_outside_period_and_can_empty_partition(
    spark, lake
):
    untouched_files = lake.read([date(2024, 3, 6)]).inputFiles()
    lake.replace_period(
        make_dataframe(spark, [make_post("new", at(90)), make_post("outside", at(1))]),
        Period(at(60), at(days=2)),
    )
    assert collect_texts(lake.read()) == {"first", "new", "third"}
    assert lake.read([date(2024, 3, 6)]).inputFiles() == untouched_files


def test_append_is_idempotent_per_writer_and_load(spark, tmp_path):
    table = Table(spark, str(tmp_path), DELIVERY_SCHEMA)
    load_ids = [
        LoadId("a", 0),
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("b", 0),
        LoadId("a", 0),
        LoadId("a", 5),
        LoadId("b", 1),
    ]
    for load_id in load_ids:
        table.append(
            make_dataframe(spark, [make_post(f"{load_id.writer}{load_id.number}")]),
            load_id,
        )
    assert collect_sorted_tuples(table.read(), "text") == [
        ("a0",),
        ("a1",),
        ("a5",),
        ("b0",),
        ("b1",),
    ]
    compact(table)
    assert table.pieces_per_partition() == {"": 1} and table.read().count() == 5
    assert table.has_taken(LoadId("a", 5)) and not table.has_taken(LoadId("a", 6))


def test_auto_compaction_merges_appends_and_drops_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("groundswell.sources.table._MERGE_WIDTH", 3)
    table = LakeTable(spark, str(tmp_path), DELIVERY_SCHEMA, "created_at")
    upsert_table = UpsertTable(table, ["uri"], [desc("seq")])
    segment_counts = []
    for i in range(14):
        upsert_table.update(
            make_dataframe(spark, [make_post(str(i), uri="changing"), make_post()]),
            LoadId("writer", i),
        )
        segment_counts.append(table.pieces_per_partition().total())
    assert max(segment_counts) <= 5 and table.read().count() <= 14 + 5
    assert upsert_table.read().count() == 15 and collect_texts(
        upsert_table.look_up(make_dataframe(spark, [make_post(uri="changing")]))
    ) == {"13"}


def test_small_upsert_does_not_rewrite_existing_rows(spark, tmp_path):
    upsert_table = UpsertTable(
        Table(spark, str(tmp_path), DELIVERY_SCHEMA), ["uri"], [desc("seq")]
    )
    upsert_table.update(
        make_dataframe(spark, [make_post("old", uri=str(i)) for i in range(100)])
    )
    upsert_table.update(make_dataframe(spark, [make_post("new", uri="7")]))
    assert not upsert_table.table.unused_folders()
    assert collect_sorted_tuples(upsert_table.read().groupBy("text").count()) == [
        ("new", 1),
        ("old", 99),
    ]


def test_key_index_syncs_with_other_writers_and_survives_compaction(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("groundswell.sources.table._MERGE_WIDTH", 2)
    writer = DedupWriter(lake, "uri")
    writer.insert(make_dataframe(spark, [make_post("a", uri="a")]))
    lake.append(make_dataframe(spark, [make_post("b", uri="b")]))
    for new_uri in "cd":
        writer.insert(
            make_dataframe(
                spark,
                [
                    make_post(uri if uri == new_uri else "again", at(days=5), uri=uri)
                    for uri in {*"abc", new_uri}
                ],
            )
        )
    assert (
        collect_texts(lake.read()) == {"first", "edge", "second", "third", *"abcd"}
        and lake.read().count() == 8
    )


def test_small_insert_scans_fraction_of_large_index(spark, tmp_path):
    existing_df = spark.range(300_000).selectExpr("string(id) AS uri")
    writer = DedupWriter(
        Table(spark, str(tmp_path), existing_df.schema.toNullable()), "uri"
    )
    sc = spark.sparkContext
    writer.insert(existing_df)
    sc.setJobGroup("small load", "")
    writer.insert(spark.range(299_998, 300_002).selectExpr("string(id) AS uri"))
    sc.setLocalProperty("spark.jobGroup.id", None)

    jobs = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup("small load"),
    )
    stages = map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    assert 0 < sum(stage.inputRecords() for stage in stages) < 17_000
    assert writer.table.read().count() == 300_002


def test_snapshot_can_be_replaced_with_empty_dataframe(spark, tmp_path):
    table = Table(spark, str(tmp_path), DELIVERY_SCHEMA)
    assert table.read().count() == 0
    table.replace(make_dataframe(spark, [make_post()]))
    table.replace(make_dataframe(spark, []))
    assert table.read().count() == 0 and table.read().columns == DELIVERY_SCHEMA.names


def test_write_failure_before_commit_leaves_table_unchanged(spark, lake, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "publish", fail_publish)
        lake.replace(make_dataframe(spark, [make_post("lost")]))
    assert collect_texts(lake.read()) == {"first", "edge", "second", "third"}
    assert len(lake.unused_folders()) == 1
    lake.replace(make_dataframe(spark, [make_post("retried")]))
    assert collect_texts(lake.read()) == {"retried"}


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    fs.create_text("commit", "one")
    with pytest.raises(FileExistsError):
        fs.create_text("commit", "two")
    assert fs.read_text("commit") == "one"


def test_table_opens_by_path_and_rejects_write_that_drops_columns(
    spark, tmp_path, lake
):
    assert_same_rows(open_table(spark, f"{tmp_path}/a lake").read(), lake.read())
    narrow_table = LakeTable(spark, f"{tmp_path}/a lake", POST_SCHEMA, "created_at")
    assert narrow_table.read().count() == 4
    with pytest.raises(ValueError, match="has the columns"):
        narrow_table.replace(narrow_table.read())
    with pytest.raises(FileNotFoundError):
        open_table(spark, f"{tmp_path}/nowhere")
