"""Process a large backlog in micro-batches without affecting results.

Log files are unordered, so a job that processed one micro-batch at a time would close windows and evict state that
the next one still needs. Each micro-batch is therefore only read and parsed, which is the bulk of the work, then
staged as Parquet and checkpointed. The job then receives all staged data as a single batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sinks.batch_tables import AppendTable
from tallyhouse.sinks.folders import Folder, ManagedFolder
from tallyhouse.sinks.tables import short_lived_scratch
from tallyhouse.sources.inputs import Inputs
from tallyhouse.streaming.warehouse import BatchHandler, Warehouse


def process_backlog(
    warehouse: Warehouse,
    stage: str,
    build_stream: Callable[[Inputs], DataFrame],
    batch_handler: BatchHandler,
) -> None:
    """Resume any unfinished backlog from an earlier run, then process new files if the input is large."""
    backlog_root = warehouse.progress / stage / "backlog"

    def stage_and_process(folder: Folder) -> None:
        stream_df = build_stream(warehouse.inputs.paced())
        staging_table = AppendTable(folder, stream_df.schema)
        first_batch_id = int(folder.name.split("-")[1])

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A batch started before this backlog may be partially written, so retry it with the original handler.
            (staging_table.write if batch_id >= first_batch_id else batch_handler)(
                batch_df, batch_id
            )

        with short_lived_scratch():
            if "_drained" not in folder.names():
                warehouse.drain(stage, stream_df, stage_batch)
                folder.add_note("_drained", "every instalment is parked")
            if not (staged_df := staging_table.read()).isEmpty():
                batch_handler(staged_df, staging_table.batch_ids()[-1])
        folder.move_to(backlog_root / f"_done-{folder.name}")

    for name in backlog_root.names():
        if name.startswith("from-"):
            stage_and_process(backlog_root / name)
    if warehouse.inputs.needs_pacing:
        staging_folder = ManagedFolder(
            backlog_root, f"from-{warehouse.next_batch_id(stage)}"
        ).create()
        stage_and_process(staging_folder)
        staging_folder.remove()
