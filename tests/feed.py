"""Test harness for feeding synthetic trips to a streaming job."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterhouse.sources.datasets import stream_parquet
from meterhouse.sources.versioned import ManifestLog
from tests.support import create_trips_arrow_table


class TripFeed:
    """Write trips to a streaming source directory and restart the job for each delivery."""

    def __init__(self, spark, folder: Path, job, **job_kwargs):
        self.spark, self.inbox = spark, folder / "inbox"
        self.job = lambda: job(spark, folder / "job", **job_kwargs)
        self.inbox.mkdir()

    def land(self, trips) -> None:
        temp_file = self.inbox / ".draft"
        pq.write_table(
            create_trips_arrow_table(trips) if isinstance(trips, list) else trips,
            temp_file,
        )
        temp_file.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def deliver(self, trips):
        self.land(trips)
        return self.resume()

    def resume(self):
        return self.job().catch_up(stream_parquet(self.spark, str(self.inbox)))

    def deliver_and_crash(self, trips, monkeypatch, after_commit: bool) -> None:
        """Inject a failure just before or after a table commit, leaving the batch incomplete."""
        original_commit = ManifestLog.commit

        def failing_commit(*args):
            if after_commit:
                original_commit(*args)
            raise OSError("made to fail")

        with monkeypatch.context() as patch:
            patch.setattr(ManifestLog, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="made to fail"):
                self.deliver(trips)
