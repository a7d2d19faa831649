"""Search-index delivery: JSON documents with stable ids, written as bulk request files.

A document's id depends only on its key columns, so delivering the same rows again replaces the
documents instead of adding copies. Bulk files use the newline-delimited ``index`` action format
(an action line naming the id, then the document); a file holds at most ``bulk_size`` documents,
so each file is one bulk request.

:func:`send_documents` delivers rows from a running job. It takes any :data:`Index`; that of a search
service is :class:`HttpIndex`. What the index refuses is sent again until it is accepted.
"""

from __future__ import annotations

import itertools
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BULK_SIZE = 1000

#: Takes the ``(doc_id, document)`` pairs of one bulk request and returns the ids it refused for now.
Index = Callable[[list[tuple[str, str]]], Collection[str]]

#: Statuses with which a search service asks to be sent a request or a document again.
BUSY = {429, 502, 503, 504}
FIRST_WAIT, LONGEST_WAIT = 0.2, 30.0


def index_documents(
    df: DataFrame,
    key_cols: Sequence[str] = ("window_minute", "domain"),
    doc_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``doc_id`` (from the key columns) and ``document`` (a JSON object of ``doc_cols``).

    The id joins the key values with ``|``; the first key of the traffic documents has a fixed
    length, so different keys always give different ids.
    """
    doc_cols = list(doc_cols or df.columns)
    doc_id = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    document = F.to_json(F.struct(*[F.col(c) for c in doc_cols]))
    return df.select(*df.columns, doc_id.alias("doc_id"), document.alias("document"))


def bulk_records(docs: DataFrame, index: str) -> DataFrame:
    """One text record per document: the ``index`` action line and the document line."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col("document")).alias("value"))


def write_bulk_files(docs: DataFrame, path: str, index: str, bulk_size: int = DEFAULT_BULK_SIZE) -> None:
    """Write bulk request files of at most ``bulk_size`` documents each, replacing ``path``."""
    (
        bulk_records(docs, index)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", bulk_size)
        .text(path)
    )


@dataclass(frozen=True)
class HttpIndex:
    """The named index of a search service with a bulk endpoint.

    A document that the service rejects for good, for instance because of its fields, fails the job:
    sending it again would not help, and leaving it out would lose it.
    """

    url: str
    name: str
    timeout: float = 60.0

    def __call__(self, documents: list[tuple[str, str]]) -> Collection[str]:
        ids = [doc_id for doc_id, _ in documents]
        lines = [f"{json.dumps({'index': {'_index': self.name, '_id': i}})}\n{document}\n" for i, document in documents]
        status, answer = _post(f"{self.url.rstrip('/')}/_bulk", "".join(lines).encode(), self.timeout)
        if status in BUSY:
            return ids
        if status >= 400:
            raise RuntimeError(f"{self.url} refused a bulk request with status {status}")
        found = [item["index"] for item in answer["items"]] if answer.get("errors") else []
        broken = [item for item in found if item["status"] >= 400 and item["status"] not in BUSY]
        if broken:
            raise RuntimeError(f"{self.url} cannot take document {broken[0]['_id']}: {broken[0].get('error')}")
        return [item["_id"] for item in found if item["status"] in BUSY]


def _post(url: str, body: bytes, timeout: float) -> tuple[int, dict]:
    """The status and the JSON answer of a bulk request."""
    request = urllib.request.Request(url, data=body, headers={"Content-Type": "application/x-ndjson"}, method="POST")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.status, json.loads(answer.read() or b"{}")
    except urllib.error.HTTPError as error:
        return error.code, {}


def send_bulk(documents: Iterable[tuple[str, str]], index: Index, bulk_size: int = DEFAULT_BULK_SIZE) -> None:
    """Send documents in requests of at most ``bulk_size``, each until all of it is accepted.

    Refused documents are sent again after a wait that doubles while the index accepts none of them.
    """
    left = iter(documents)
    while pending := list(itertools.islice(left, bulk_size)):
        wait = FIRST_WAIT
        while refused := set(index(pending)):
            wait = FIRST_WAIT if len(refused) < len(pending) else min(2 * wait, LONGEST_WAIT)
            pending = [(doc_id, document) for doc_id, document in pending if doc_id in refused]
            time.sleep(wait)


def send_documents(docs: DataFrame, index: Index, bulk_size: int = DEFAULT_BULK_SIZE) -> None:
    """Deliver the rows of :func:`index_documents` from the executors.

    A task that runs again sends the same ids again, which leaves the index unchanged.
    """
    docs.select("doc_id", "document").foreachPartition(lambda rows: send_bulk(map(tuple, rows), index, bulk_size))
