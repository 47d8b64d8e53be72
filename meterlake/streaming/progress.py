"""Read each micro-batch's input files and watermark from a file stream's checkpoint."""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import SparkSession

from meterlake.sources import files


@dataclass(frozen=True)
class StreamCheckpoint:
    """A checkpoint directory. Each log file has a version header, then one JSON record per line."""

    spark: SparkSession
    folder: str

    def committed_batches(self) -> list[int]:
        """Return the batch IDs still retained in the commit log, in ascending order."""
        paths = files.glob_paths(self.spark, f"{self.folder}/commits/[0-9]*")
        return sorted(int(path.rpartition("/")[2]) for path in paths)

    def closed_until(self, batch_id: int) -> datetime | None:
        """Return a batch's late-data cutoff (the previous batch's watermark) as wall-clock time."""
        watermark_ms = (
            self._records(f"offsets/{batch_id - 1}")[0]["batchWatermarkMs"]
            if batch_id
            else 0
        )
        return (
            datetime(1970, 1, 1) + timedelta(milliseconds=watermark_ms)
            if watermark_ms
            else None
        )

    def input_files(self, batch_id: int) -> list[str]:
        """Return the paths of the files that a batch read."""
        log_offset = self._records(f"offsets/{batch_id}")[1]["logOffset"]
        log_file = f"sources/0/{log_offset}"
        if not files.exists(self.spark, f"{self.folder}/{log_file}"):
            log_file += ".compact"
        paths = [
            record["path"]
            for record in self._records(log_file)
            if record["batchId"] == log_offset
        ]
        return [unquote(path) for path in paths]

    def _records(self, log_file: str) -> list[dict]:
        lines = files.read_text(self.spark, f"{self.folder}/{log_file}").splitlines()
        return [json.loads(line) for line in lines[1:]]
