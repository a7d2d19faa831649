"""Counters of running streams, kept over restarts.

A stream reports each micro-batch with its number, the rows it read and the metrics observed on its
DataFrame (``df.observe``). Spark keeps only the last hundred reports. :class:`StreamCounters` listens
to all of them and keeps one small file of totals for each stream, with the number of the last batch
counted. A batch that runs again after a restart is thus not counted twice, and a report that never
came, because the driver was lost just after the batch, shows as a missing batch.
"""

from __future__ import annotations

import json
import time
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

INPUT_ROWS = "input_rows"
MISSING = "missing_batches"


class StreamCounters(StreamingQueryListener):
    """Totals of the session's streams, in files under ``folder`` named by the stream's id.

    Register one with ``spark.streams.addListener`` before the streams start. Whole numbers among the
    observed metrics are added up under their own names.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read(self, stream: str) -> dict:
        files = self._files()
        for name in (f"{stream}.json", f"{stream}.new"):  # the second is left if the driver is lost while replacing
            if files.exists(self._path(name)):
                source = files.open(self._path(name))
                try:
                    return json.loads(source.readUTF())
                finally:
                    source.close()
        return {"batch": -1, "totals": {}}

    def _write(self, stream: str, state: dict) -> None:
        files, new, old = self._files(), self._path(f"{stream}.new"), self._path(f"{stream}.json")
        target = files.create(new, True)
        target.writeUTF(json.dumps(state))
        target.close()
        files.delete(old, False)
        files.rename(new, old)

    def add(self, stream: str, batch: int, counted: dict[str, int]) -> None:
        """Count a batch, unless it or a later one has been counted."""
        state = self._read(stream)
        if batch > state["batch"]:
            totals = Counter(state["totals"])
            totals.update({**counted, MISSING: batch - state["batch"] - 1})
            self._write(stream, {"batch": batch, "totals": dict(totals)})

    def totals(self, query: StreamingQuery, patience: float = 10.0) -> dict[str, int]:
        """The totals of a stream since its first start, once its latest batch is counted."""
        last, deadline = query.lastProgress, time.monotonic() + patience
        while last and self._read(query.id)["batch"] < last["batchId"] and time.monotonic() < deadline:
            time.sleep(0.05)
        return self._read(query.id)["totals"]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        observed = [row.asDict() for row in progress.observedMetrics.values()]
        whole = {k: v for row in observed for k, v in row.items() if isinstance(v, int)}
        self.add(str(progress.id), progress.batchId, {INPUT_ROWS: progress.numInputRows, **whole})

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
