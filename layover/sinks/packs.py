"""Compact the small batches of a versioned table into a few large files, without changing any version.

Streaming adds a folder to each table every minute, so readers soon spend longer listing and opening files than reading
them. A *pack* is a compacted folder with the rows of many batches, each row tagged with its batch ID. Readers load a
batch from the latest pack that contains it and filter out unrequested batches, so rollbacks, time travel and
refreshes are unaffected.

Packs are tracked in an index separate from the lake's commit log, which is replaced by a single small write. Compaction
can therefore run while batches are being published, and an interrupted attempt is never visible to readers.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F

from layover.operators.frames import union_all
from layover.sinks.folders import HadoopPath, generate_unique_name
from layover.sinks.tables import ROWS_PER_FILE

BATCH_COLUMN = "lake_batch"
PACK_COLUMN = "lake_pack"

TARGET_FILE_BYTES = 256 << 20


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits a conflicting change first."""


@dataclass(frozen=True)
class Pack:
    """A folder with all of a table's rows from a set of batches. Packs and batches use the ID in their folder name."""

    id: str
    batches: Sequence[str]


class PackStore:
    """The packs of one table under a lake root, as of the time this object is created."""

    def __init__(self, root: HadoopPath, table: str):
        self.root, self.table = root, table
        self.folder = root / f"_packs/{table}"
        self._indexes = (self.folder / "index").names()
        self.packs = self._newest_index()
        self._holders = {batch: pack for pack in self.packs for batch in pack.batches}

    def _newest_index(self) -> list[Pack]:
        """Load packs from the latest valid index, oldest first. Skip index files truncated by an interrupted write."""
        for index_name in reversed(self._indexes):
            try:
                return [
                    Pack(**entry)
                    for entry in json.loads(
                        (self.folder / f"index/{index_name}").read()
                    )
                ]
            except ValueError:
                continue
        return []

    def holder(self, batch: str) -> Pack | None:
        return self._holders.get(batch)

    def path(self, batch: str) -> str:
        """Return the folder to read a batch from."""
        pack = self.holder(batch)
        return self.pack_path(pack.id) if pack else self.batch_path(batch)

    def pack_path(self, pack_id: str) -> str:
        return f"{self.folder.uri}/{PACK_COLUMN}={pack_id}"

    def batch_path(self, batch: str) -> str:
        """Return the folder a batch was originally written to."""
        return f"{self.root.uri}/{self.table}/{BATCH_COLUMN}={batch}"

    def scans(self, batches: Iterable[str], reader: DataFrameReader) -> list[DataFrame]:
        """Read batches with one scan for uncompacted batches, one for full packs, and one per partially read pack."""
        batches_by_path = defaultdict(list)
        for batch in batches:
            batches_by_path[self.path(batch)].append(batch)
        uncompacted_paths = []
        full_pack_paths = []
        dfs = []
        for path, batch_ids in batches_by_path.items():
            pack = self.holder(batch_ids[0])
            if pack is None:
                uncompacted_paths.append(path)
            elif len(batch_ids) == len(pack.batches):
                full_pack_paths.append(path)
            else:
                dfs.append(
                    reader.option("basePath", path)
                    .parquet(path)
                    .filter(F.col(BATCH_COLUMN).isin(batch_ids))
                )
        if full_pack_paths:
            dfs.append(
                reader.option("basePath", self.folder.uri)
                .parquet(*full_pack_paths)
                .drop(PACK_COLUMN)
            )
        if uncompacted_paths:
            dfs.append(
                reader.option("basePath", f"{self.root.uri}/{self.table}").parquet(
                    *uncompacted_paths
                )
            )
        return dfs

    def _sizes(self, paths: Sequence[str]) -> dict[str, int]:
        """Return each folder's size in bytes, keyed by folder name. Spark lists the files without opening them."""
        files_df = self.root.spark.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        )
        folder_name = F.split_part("path", F.lit("/"), F.lit(-2))
        sizes = dict(files_df.groupBy(folder_name).agg(F.sum("length")).collect())
        if not sizes.keys() <= {path.rpartition("/")[2] for path in paths}:
            raise ValueError(
                f"{self.table} is partitioned, and only flat tables are packed"
            )
        return sizes

    def add(
        self,
        batches: Sequence[str],
        file_bytes: int = TARGET_FILE_BYTES,
        min_folders: int = 2,
    ) -> Pack | None:
        """Compact batches in folders smaller than half of ``file_bytes``, if at least ``min_folders`` folders qualify.

        Small packs also qualify, so frequent runs do not accumulate them, while rows in large packs are never
        rewritten. Files are range-partitioned by batch, so a batch filter skips most files. Rows per file are also
        capped, because a single task writes each file and rows can expand to 100x their on-disk size.
        """
        if min_folders < 2 or file_bytes < 1:
            raise ValueError(
                "a pack is made from two folders or more, into files of a positive size"
            )
        folders = {self.path(batch) for batch in batches}
        sizes = self._sizes(sorted(folders)) if len(folders) >= min_folders else {}
        small_folders = {
            path: size
            for path in folders
            if (size := sizes.get(path.rpartition("/")[2], 0)) < file_bytes / 2
        }
        if len(small_folders) < min_folders:
            return None

        pack = Pack(
            generate_unique_name(),
            [batch for batch in batches if self.path(batch) in small_folders],
        )
        df = union_all(
            self.scans(pack.batches, self.root.spark.read.option("mergeSchema", True))
        )
        num_files = max(
            1,
            math.ceil(sum(small_folders.values()) / file_bytes),
            math.ceil(df.count() / ROWS_PER_FILE),
        )
        clustered_df = (
            df.withColumn("_place", F.monotonically_increasing_id())
            .repartitionByRange(num_files, BATCH_COLUMN, "_place")
            .drop("_place")
            .sortWithinPartitions(BATCH_COLUMN)
        )
        clustered_df.write.parquet(self.pack_path(pack.id))
        self._commit(pack)
        return pack

    def _commit(self, new_pack: Pack) -> None:
        pack_by_batch = self._holders | dict.fromkeys(new_pack.batches, new_pack)
        active_pack_ids = {pack.id for pack in pack_by_batch.values()}
        packs = [pack for pack in (*self.packs, new_pack) if pack.id in active_pack_ids]
        index_name = f"{int(self._indexes[-1].removesuffix('.json')) + 1 if self._indexes else 1:010d}.json"
        if not (self.folder / f"index/{index_name}").create(
            json.dumps(list(map(asdict, packs)))
        ):
            raise ConcurrentWriteError(
                f"{self.table} in {self.root.uri} was packed by another writer"
            )
        self.packs, self._holders, self._indexes = (
            packs,
            pack_by_batch,
            [*self._indexes, index_name],
        )
