"""Record the completed steps of a run as marker files alongside its output."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from layover.sinks.folders import HadoopPath, generate_unique_name

log = logging.getLogger(__name__)


class RunProgress:
    """Tracks the completed steps of a run. Reuse the ``run_id`` to resume it, or use a new one to rerun every step."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self._root = HadoopPath(spark, root)
        self._run = self._root / "_runs" / run_id

    def finished(self) -> list[str]:
        return (self._run / "finished").names()

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a step unless it has completed. An interrupted step is rerun, so it must overwrite its output."""
        marker = self._run / "finished" / name
        if marker.exists():
            log.info("skipping %s, which has finished", name)
            return
        action()
        marker.touch()

    def appending_step(self, name: str, writer: Callable[[str], object]) -> None:
        """Run a step that appends to tables, exactly once.

        The step writes to its own hidden staging directory, and its files are moved into the target tables only once
        the write completes. An interrupted write leaves the tables unchanged, and an interrupted move resumes on rerun.
        """

        def stage_and_publish() -> None:
            marker_dir = self._run / "staged" / name
            if not marker_dir.names():
                attempt_id = generate_unique_name()
                writer((self._run / "attempts" / attempt_id).uri)
                (marker_dir / attempt_id).touch()
            staging_dir = self._run / "attempts" / marker_dir.names()[0]
            if staging_dir.exists():
                staging_dir.move_into(self._root)

        self.step(name, stage_and_publish)
