"""Run a streaming job over historical data to backfill its table or test a change."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from layover.operators.batches import split_aligned_by_time
from layover.operators.frames import run_concurrently
from layover.sinks.folders import HadoopPath, ScratchDir, work_folder
from layover.streaming import control


def replay(
    start_query: Callable[..., StreamingQuery],
    sources: Sequence[DataFrame],
    time_col: str,
    path: str,
    slices: int = 3,
) -> None:
    """Replay tables through a streaming job in batches ordered by ``time_col``, draining it at the end.

    ``start_query`` takes one stream per source, plus ``path``, ``checkpoint`` and ``trigger``. The sources are split
    into slices of equal duration, each with as many files as its size requires. Slices land one at a time, and for each
    the job resumes from its checkpoint, catches up and stops. The slices are staged copies of the source data, and are
    deleted even if the replay fails.
    """
    spark = sources[0].sparkSession
    work_dir = HadoopPath(spark, work_folder(spark, "replay"))
    checkpoint = (work_dir / "checkpoint").uri
    staging_dir = ScratchDir(work_dir)
    try:
        writes = [
            partial(
                df.write.parquet,
                (staging_dir / f"waiting/{source_index}/{slice_index}").uri,
            )
            for source_index, batches in enumerate(
                split_aligned_by_time(sources, time_col, slices)
            )
            for slice_index, df in enumerate(batches)
        ]
        run_concurrently(spark, writes)

        landing_dirs = [
            staging_dir / f"landed/{source_index}"
            for source_index in range(len(sources))
        ]
        for slice_index in range(slices):
            for source_index, landing_dir in enumerate(landing_dirs):
                (staging_dir / f"waiting/{source_index}/{slice_index}").move_into(
                    landing_dir / str(slice_index)
                )
            if slice_index == slices - 1:
                control.drain(spark, checkpoint)
            streams = [
                control.read_stream(spark, landing_dir.uri, df.schema)
                for landing_dir, df in zip(landing_dirs, sources)
            ]
            start_query(
                *streams, path=path, checkpoint=checkpoint, trigger=control.CATCH_UP
            ).awaitTermination()
    finally:
        staging_dir.discard()
