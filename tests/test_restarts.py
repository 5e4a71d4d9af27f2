"""Test that streaming jobs produce the same tables regardless of batch boundaries, restarts and replays."""

import json
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.sources.behaviour import PAGE_VIEWS
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.streaming.stages import consume
from tests.support import (
    LOGS,
    InputFolder,
    change,
    millis,
    collect_sorted_rows,
    view,
)

# Both restarts occur mid-window, during a spike in orders.
RESTART_TIMES_MS = [millis("2024-02-24 00:00:33"), millis("2024-03-02 20:00:25")]


def _event_millis(log: str, message: dict) -> int:
    try:
        return int(json.loads(message["payload"])["ts"]) * (
            1 if log == "topic_log" else 1000
        )
    except (KeyError, TypeError, ValueError):
        return int(message["arrived_at"].timestamp() * 1000)


def _split_by_event_time(data_dir: str) -> list[dict[str, list]]:
    """Resequence the sample logs to arrive in event-time order and split them at the restart times."""
    tables = {
        log: pq.read_table(f"{data_dir}/{log}.parquet").to_pylist() for log in LOGS
    }
    events = sorted(
        (_event_millis(log, row), row["seq"], log, row)
        for log, rows in tables.items()
        for row in rows
    )
    arrival_times = sorted(row["arrived_at"] for *_, row in events)
    batches = [{log: [] for log in LOGS} for _ in range(len(RESTART_TIMES_MS) + 1)]
    for seq, (event_ms, _, log, row) in enumerate(events):
        batches[sum(event_ms >= restart_ms for restart_ms in RESTART_TIMES_MS)][
            log
        ].append(row | {"seq": seq, "arrived_at": arrival_times[seq]})
    return batches


def _delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the write, so Spark replays that batch."""
    for commits_dir in output_dir.rglob("checkpoint/commits"):
        for last_batch_id in sorted(
            int(path.name) for path in commits_dir.glob("[0-9]*")
        )[-1:]:
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _with_lookups(data_dir: str, folder: Path) -> InputFolder:
    inputs = InputFolder(folder)
    for name in set(SCHEMAS) - set(LOGS):
        inputs.add(name, pq.read_table(f"{data_dir}/{name}.parquet").to_pylist())
    return inputs


def test_backlog_staged_before_crash_is_processed_exactly_once(inputs, warehouse):
    def fail_batch(batch_df, batch_id):
        raise OSError("crashed")

    for _ in range(3):
        inputs.send("topic_log", view())
    with pytest.raises(OSError, match="crashed"):
        consume(warehouse(files_per_batch=1), "job", PAGE_VIEWS, ["seq"], fail_batch)
    inputs.send("topic_log", view())
    batches = []
    consume(
        warehouse(),
        "job",
        PAGE_VIEWS,
        ["seq"],
        lambda batch_df, batch_id: batches.append(collect_sorted_rows(batch_df)),
    )
    assert batches == [[(1,), (2,), (3,)], [(4,)]]
