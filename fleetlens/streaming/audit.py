"""Count what streams store while they store it, so an audit needs no scan of its own."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class ObservedCounts(StreamingQueryListener):
    """Totals of the counts that streams observe, over all micro-batches since it was added to the session.

    A micro-batch that is repeated after a failure counts once. Add it with
    ``spark.streams.addListener`` before the streams start.
    """

    def __init__(self):
        self._batches, self._ended, self._news = {}, set(), threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        with self._news:
            for name, counts in progress.observedMetrics.items():
                self._batches[str(progress.id), progress.batchId, name] = counts.asDict()

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def await_reports(self, queries: Sequence[StreamingQuery], timeout_s: float = 60) -> None:
        """Wait for the last reports of ``queries`` that have ended; reports arrive a little later than the rows."""
        runs = {str(query.runId) for query in queries}
        with self._news:
            if not self._news.wait_for(lambda: runs <= self._ended, timeout_s):
                raise TimeoutError(f"no final report from {len(runs - self._ended)} streams")

    def totals(self) -> dict[str, int]:
        """Total by name of the count; counts of one name are added up over all streams."""
        totals = Counter()
        with self._news:
            for counts in self._batches.values():
                totals.update(counts)
        return dict(totals)
