"""Streaming jobs: any split into micro-batches, stop and restart, same final result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from compare import rows_of_spark
from ratecast.plans import monitoring as mo
from ratecast.plans import preprocess as pp
from ratecast.plans import stored_models as sm
from ratecast.sources.bundles import from_stored_row
from ratecast.streaming import jobs as st


def _land(src: str, folder: str, pieces: int) -> list[str]:
    """Cut a table into consecutive slices, in its own row order, as landing files."""
    t = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(t.slice(i * step, step), path)
    return paths


def _hide(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


def _reveal(folder: str, dest: str) -> None:
    for name in sorted(os.listdir(folder)):
        os.rename(os.path.join(folder, name), os.path.join(dest, name))


def _forget_last_commit(out: str) -> None:
    """Leave the checkpoint as a crash does that comes after a batch's writes, before its commit."""
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    _hide([os.path.join(commits, n) for n in (last, f".{last}.crc")], os.path.join(out, "lost"))


def test_metrics_stream_survives_restart(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    later = os.path.join(scratch_dir, "later")
    parts = _land(os.path.join(odd_dir, "prediction_log.parquet"), landing, 4)
    _hide(parts[2:], later)
    out = os.path.join(scratch_dir, "out")
    st.prediction_metrics_stream(spark, landing, out, max_files=1)
    _forget_last_commit(out)
    _reveal(later, landing)
    final = st.prediction_metrics_stream(spark, landing, out, max_files=1)
    assert rows_of_spark(final) == rows_of_spark(mo.metrics_by_model(spark, odd_dir))


def test_landing_stream_matches_batch(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    later = os.path.join(scratch_dir, "later")
    parts = _land(os.path.join(odd_dir, "rate_rows.parquet"), landing, 3)
    _hide(parts[1:], later)
    out = os.path.join(scratch_dir, "out")
    bundle = from_stored_row(sm.active_row(spark, odd_dir))
    st.merge_landings_stream(spark, landing, out, max_files=1, bundle=bundle)
    _forget_last_commit(out)
    _reveal(later, landing)
    tables = st.merge_landings_stream(spark, landing, out, max_files=1, bundle=bundle)
    assert rows_of_spark(tables["processed"]) == rows_of_spark(pp.processed_rows(spark, odd_dir))
    assert rows_of_spark(tables["forecast"]) == rows_of_spark(
        sm.latest_forecast_by_feed(spark, odd_dir)
    )
    dropped = pp.quarantine_from_numbered(pp.numbered_lines(spark.read.parquet(f"{odd_dir}/rate_rows.parquet")))
    assert rows_of_spark(tables["quarantine"]) == rows_of_spark(dropped)


def test_streams_without_rows(spark, odd_dir, scratch_dir):
    for name in ("rate_rows", "prediction_log"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").where("false").write.parquet(f"{scratch_dir}/{name}.parquet")
    assert st.stream_prediction_metrics(spark, scratch_dir).count() == 0
    assert st.merge_rate_landings_stream(spark, scratch_dir).count() == 0
