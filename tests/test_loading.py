"""Idempotent loading, incremental merges, streaming restarts and request splitting, on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoheat.operators import cells as C
from geoheat.operators.prepare import valid_pickups
from geoheat.plans.ingest import current_counts, hot_cells_from_counts, incremental_cell_counts, load_trip_files, merged_versions
from geoheat.plans.trip_jobs import quarantine_trip_lines
from geoheat.sources import store
from geoheat.sources.tables import TRIP_FILES_SCHEMA, TRIPS_SCHEMA
from geoheat.streaming import jobs

T0 = dt.datetime(2010, 3, 1, 8, 0)


def _trip(trip_id, file_id, point, time, line_no=1):
    return (trip_id, file_id, line_no, "V", time, time, 1, 1.0, point, point, "card", 5.0, 1.0, 6.0, T0)


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def _files(spark, ids):
    return spark.createDataFrame(
        [(i, f"f{i}.txt", "2010-03", T0 + dt.timedelta(hours=i)) for i in ids], TRIP_FILES_SCHEMA
    )


ROWS = [
    _trip(1, 1, "(-73.98,40.75)", "2010-03-02 10:00:00"),
    _trip(1, 1, "(-73.98,40.75)", "2010-03-02 10:00:00"),  # a repeated line
    _trip(2, 1, "(-73.97,40.76)", "2010-03-03 11:00:00"),
    _trip(3, 1, "bad point", "2010-03-03 11:00:00"),
    _trip(4, 2, "(-73.96,40.70)", "2010-04-31 11:00:00"),  # impossible date
    _trip(5, 2, "(-73.96,40.70)", "2010-03-05 09:00:00"),
    _trip(6, 3, "(-73.95,40.71)", "2010-03-06 09:00:00"),
]


def test_loading_is_idempotent_and_only_loads_new_files(spark):
    root = store.new_run_dir(spark, "load-test")
    trips = _trips(spark, ROWS)
    loaded, bad = load_trip_files(spark, trips, _files(spark, [1, 2]), root)
    assert sorted(r.trip_id for r in loaded.collect()) == [1, 2, 5]
    assert sorted((r.trip_id, r.reason) for r in bad.collect()) == [(3, "bad_point"), (4, "bad_time")]
    loaded, _ = load_trip_files(spark, trips, _files(spark, [1, 2, 3]), root)
    assert sorted(r.trip_id for r in loaded.collect()) == [1, 2, 5, 6]
    loaded, bad = load_trip_files(spark, trips, _files(spark, [1, 2, 3]), root)
    assert sorted(r.trip_id for r in loaded.collect()) == [1, 2, 5, 6]
    assert bad.count() == 2


def test_incremental_counts_merge_each_file_once(spark):
    root = store.new_run_dir(spark, "merge-test")
    trips = _trips(spark, ROWS)
    direct = C.cell_counts(C.clip_cells(C.assign_cells(valid_pickups(trips))))
    want = sorted(tuple(r) for r in direct.collect())
    got = incremental_cell_counts(spark, trips, _files(spark, [1, 2, 3]), root)
    assert sorted(tuple(r) for r in got.select("x", "y", "z", "point_count").collect()) == want
    versions = merged_versions(spark, root)
    again = incremental_cell_counts(spark, trips, _files(spark, [1, 2, 3]), root)
    assert merged_versions(spark, root) == versions
    assert sorted(tuple(r) for r in again.select("x", "y", "z", "point_count").collect()) == want


def test_incremental_counts_take_in_files_that_arrive_later(spark):
    root = store.new_run_dir(spark, "merge-later-test")
    trips = _trips(spark, ROWS)
    first = incremental_cell_counts(spark, trips, _files(spark, [1]), root)
    assert sorted(r.point_count for r in first.collect()) == [1, 2]
    both = incremental_cell_counts(spark, trips, _files(spark, [1, 2]), root)
    assert sorted(r.point_count for r in both.collect()) == [1, 1, 2]
    assert [f for _, f in merged_versions(spark, root)] == [1, 2]


def test_incremental_counts_merge_many_files_in_as_many_jobs_as_few(spark):
    jobs_run = []
    for n in (3, 30):
        root = store.new_run_dir(spark, "merge-many-test")
        trips = _trips(spark, [_trip(i, i, f"(-73.9{i % 2},40.75)", "2010-03-02 10:00:00") for i in range(n)])
        spark.sparkContext.setJobGroup(f"merge-{n}", "")
        incremental_cell_counts(spark, trips, _files(spark, range(n)), root)
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"merge-{n}")))
        assert [f for _, f in merged_versions(spark, root)] == list(range(n))
        for i in range(0, n, 7):  # the table can be read as it was after each file
            want = sorted(c for c in (i // 2 + 1, (i + 1) // 2) if c)
            assert sorted(r.point_count for r in current_counts(spark, root, after=i).collect()) == want
    assert jobs_run[0] == jobs_run[1]


def test_hot_cells_from_counts_start_fewer_jobs_than_there_are_files(spark):
    trips = _trips(spark, [_trip(i, i, "(-73.98,40.75)" if i % 3 else "(-73.9,40.7)", "2010-03-02 10:00:00") for i in range(60)])
    spark.sparkContext.setJobGroup("hot-cells-of-many-files", "")
    counts = incremental_cell_counts(spark, trips, _files(spark, range(60)), store.new_run_dir(spark, "hot-many-test"))
    assert [(r.x, r.y, r.z) for r in hot_cells_from_counts(counts).collect()] == [(-7398, 4075, 2), (-7390, 4070, 2)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("hot-cells-of-many-files")) < 60


def test_clean_feed_has_an_empty_quarantine(spark):
    root = store.new_run_dir(spark, "clean-test")
    clean = _trips(spark, [ROWS[0], ROWS[2]])
    assert quarantine_trip_lines(clean, f"{root}/lines").collect() == []
    loaded, bad = load_trip_files(spark, clean, _files(spark, [1]), f"{root}/load")
    assert loaded.count() == 2 and bad.count() == 0


def test_stream_ingest_stores_lines_once_over_batches(spark):
    base = store.new_run_dir(spark, "ingest-stream-test")
    feed, root = f"{base}/feed", f"{base}/job"
    batches = [[ROWS[3], ROWS[4]], [ROWS[0], ROWS[3]], [ROWS[0], ROWS[2], ROWS[4]]]  # the first holds invalid lines only
    for i, rows in enumerate(batches):
        _trips(spark, rows).coalesce(1).write.parquet(f"{feed}/chunk={i:04d}")
        stream = jobs.trip_stream(spark, f"{feed}/chunk=*")
        jobs.ingest_trips_stream(stream, _files(spark, [1, 2, 3]), root).awaitTermination()
    assert sorted(r.trip_id for r in jobs.read_stream_table(spark, root).collect()) == [1, 2]
    assert sorted(r.trip_id for r in jobs.read_stream_table(spark, root, "quarantine").collect()) == [3, 4]


def test_stream_restart_counts_every_row_once(spark):
    base = store.new_run_dir(spark, "stream-test")
    feed, root = f"{base}/feed", f"{base}/job"
    trips = _trips(spark, ROWS)
    trips.where("file_id = 1").coalesce(1).write.parquet(f"{feed}/chunk=0000")
    jobs.daily_cell_counts_stream(jobs.trip_stream(spark, f"{feed}/chunk=*"), root).awaitTermination()
    first = {tuple(r) for r in jobs.latest_snapshot(spark, root).collect()}
    trips.where("file_id > 1").coalesce(1).write.parquet(f"{feed}/chunk=0001")
    jobs.daily_cell_counts_stream(jobs.trip_stream(spark, f"{feed}/chunk=*"), root).awaitTermination()
    final = jobs.latest_snapshot(spark, root).select("pickup_date", "x", "y", "point_count")
    want = C.daily_cell_counts(valid_pickups(trips)).select("pickup_date", "x", "y", "point_count")
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in want.collect())
    assert len(first) == 2


def test_hot_cells_are_scored_from_the_stored_counts_of_a_batch(spark, monkeypatch):
    base = store.new_run_dir(spark, "stream-test")
    _trips(spark, ROWS).coalesce(1).write.parquet(f"{base}/feed")
    read, score = [], jobs.G.gi_star_scores
    monkeypatch.setattr(jobs.G, "gi_star_scores", lambda counts, grid: read.append(counts.inputFiles()) or score(counts, grid))
    jobs.hot_cells_stream(jobs.trip_stream(spark, f"{base}/feed"), f"{base}/job").awaitTermination()
    assert read and all(read) and jobs.latest_snapshot(spark, f"{base}/job").count() > 0
