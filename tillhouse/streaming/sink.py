"""A streaming sink that applies each micro-batch to a target exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.target import Draft, Target

_CHECKPOINT_DIR = "_checkpoint"


def publish_batches(
    stream_df: DataFrame,
    target: Target,
    apply_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that stages each micro-batch in a draft via `apply_batch`, then publishes it.

    The batch ID is committed with the changes, so a batch that Spark replays after a crash is
    skipped. `every` is the trigger interval, such as "5 minutes"; without it, the query processes
    all available data and stops. The checkpoint is stored in the target, which must not be shared
    with another stream.
    """
    if "last_batch" in target.published().notes and not target.folder.has(
        _CHECKPOINT_DIR
    ):
        raise RuntimeError(
            f"{target.folder.path} has lost its checkpoint; rebuild it elsewhere"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = Target(batch_df.sparkSession, target.folder.path).draft()
        if batch_id > draft.notes.get("last_batch", -1):
            apply_batch(batch_df, draft)
            draft.notes["last_batch"] = batch_id
            draft.publish()

    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", target.folder / _CHECKPOINT_DIR)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
