"""Tests for streaming jobs across multiple micro-batches, including restarts and failure recovery."""

import random
from dataclasses import replace

import pytest

from debtlens.queries import release, release_sql, revisions, revisions_sql
from debtlens.schemas import ID, REVISIONS_SCHEMA, TEXT, schema_of
from debtlens.session import session_settings
from debtlens.sources.tables import RELEASE_TABLES, read_release, read_star
from debtlens.streaming.base import STATE_SETTINGS, read_stream
from debtlens.streaming.panel import PanelStream
from debtlens.streaming.revisions import LatestValues, RegionTotals, RevisionActivity
from debtlens.streaming.tables import BatchFolders, KeyedTable
from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows

WIDE_SCHEMA = schema_of(**dict.fromkeys(samples.SCHEMAS["debt_wide"].names, TEXT))
SCHEMAS = {"debt_revisions": REVISIONS_SCHEMA, "debt_wide": WIDE_SCHEMA}


def panel_stream(spark, data, folder):
    release = read_release(spark, data)
    return PanelStream(
        release.country_meta, release.series_meta, range(2010, 2023), folder
    )


def region_totals(spark, data, folder):
    job = RegionTotals(read_star(spark, data), folder)
    job.amounts = replace(job.amounts, snapshot_every=3)
    return job


def make_feed_job_factory(job_class):
    return lambda spark, _, folder: job_class(spark, folder)


STREAMS = {
    "panel": (panel_stream, "debt_wide", release_sql.STREAM_CLEAN_PANEL),
    "region totals": (
        region_totals,
        "debt_revisions",
        revisions_sql.STREAM_REGION_TOTALS,
    ),
    "latest": (
        make_feed_job_factory(LatestValues),
        "debt_revisions",
        revisions_sql.STREAM_LATEST_VALUES,
    ),
    "activity": (
        make_feed_job_factory(RevisionActivity),
        "debt_revisions",
        revisions_sql.STREAM_REVISION_ACTIVITY,
    ),
}


@pytest.mark.parametrize(("make_job", "feed", "sql"), STREAMS.values(), ids=STREAMS)
def test_duplicate_rows_are_aggregated_in_jvm_before_shuffle(
    spark, odd_dir, tmp_path, make_job, feed, sql
):
    job = make_job(spark, odd_dir, str(tmp_path))
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        query = job.start(
            read_stream(spark, odd_dir, feed, SCHEMAS[feed]), state_partitions=3
        )
        query.awaitTermination()
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert_matches_sql(job.read(), sql, odd_dir)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    plan = query._jsq.explainInternal(False)
    assert "Arrow" not in plan and "Aggregate" in plan[plan.rindex("Exchange") :]


def test_panel_stream_standardizes_source_headers(spark, small_dir, tmp_path):
    wide_df, *metadata_dfs = (
        spark.read.parquet(f"{small_dir}/{name}.parquet") for name in RELEASE_TABLES
    )
    headers = [
        name.removeprefix("y").replace("_", " ").title() for name in wide_df.columns
    ]
    for name, df in zip(RELEASE_TABLES, [wide_df.toDF(*headers), *metadata_dfs]):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_matches_sql(
        release.stream_clean_panel(spark, str(tmp_path)),
        release_sql.STREAM_CLEAN_PANEL,
        small_dir,
    )


@pytest.mark.parametrize(("make_job", "feed", "sql"), STREAMS.values(), ids=STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, make_job, feed, sql
):
    tables = samples.generate_edge_case_tables()
    rows = tables.pop(feed)
    data = samples.write_tables(tmp_path / "data", **tables)

    def run_stream(fail_at_batch=None):
        job = make_job(spark, data, str(tmp_path / "stream"))
        original_store = job.store

        def store_then_fail(changes, batch_id):
            original_store(changes, batch_id)
            if batch_id == fail_at_batch:
                raise RuntimeError("stopped before the batch was committed")

        job.store = store_then_fail
        return job.catch_up(
            read_stream(spark, data, feed, SCHEMAS[feed], files_per_batch=1)
        )

    samples.add_file(tmp_path / "data", feed, rows[0::4])
    assert_matches_sql(run_stream(), sql, data)

    for part in (1, 2, 3, 0):
        samples.add_file(tmp_path / "data", feed, rows[part::4])
    with pytest.raises(Exception, match="stopped before the batch was committed"):
        run_stream(fail_at_batch=2)
    assert_matches_sql(run_stream(), sql, data)
    assert_matches_sql(run_stream(), sql, data)


def test_revision_activity_uses_utc_dates_regardless_of_session_time_zone(
    spark, odd_dir
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        activity_df = revisions.stream_revision_activity(spark, odd_dir)
        assert_matches_sql(activity_df, revisions_sql.STREAM_REVISION_ACTIVITY, odd_dir)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_keyed_table_upserts_match_dict_updates(spark, tmp_path):
    table = KeyedTable(
        BatchFolders(spark, str(tmp_path), schema_of(key=ID, value=ID)),
        ["key"],
        snapshot_every=3,
    )
    assert table.read().isEmpty()
    rng, expected = random.Random(3), {}
    for batch_id in range(8):
        changes = {
            rng.randrange(12): rng.choice([None, batch_id]) for _ in range(batch_id % 5)
        }
        table.upsert(
            samples.make_df(spark, "key bigint, value bigint", list(changes.items())),
            batch_id,
        )
        assert_same_rows(table.read(as_of=batch_id - 1), expected.items())
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 3
    assert table.folders.finished() == [2, 3, 4, 5, 6, 7]

    (tmp_path / "batch=8").mkdir()
    assert_same_rows(table.read(), expected.items())


def test_batch_cleanup_preserves_directories_from_previous_runs(spark, tmp_path):
    df = spark.range(1)
    BatchFolders(spark, str(tmp_path), df.schema).write(df, 0)
    second_run_folders = BatchFolders(spark, str(tmp_path), df.schema)
    for batch_id in (0, 1, 2):
        second_run_folders.write(df, batch_id)
    second_run_folders.retire_before(2)
    assert second_run_folders.finished() == [0, 2]
