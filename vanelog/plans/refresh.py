"""End-to-end refresh from the log host to the table, run once or in a polling loop."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame

from vanelog.functions.times import OffsetPolicy
from vanelog.operators.marks import high_water_marks
from vanelog.operators.merge import ConflictPolicy
from vanelog.plans.load import merge_lines
from vanelog.plans.sync import sync_stations
from vanelog.plans.upsert import MergeSummary
from vanelog.sources.host import LogHost
from vanelog.sources.mirror import Mirror
from vanelog.sources.table import TimeTable

POLL_INTERVAL_SECONDS = 120

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The sync ID and merge summary of a refresh."""

    sync_id: int
    merged: MergeSummary


@dataclass(frozen=True)
class PollCycle:
    """One iteration of :func:`poll`: its 1-based number and either its result or its error."""

    number: int
    result: object = None
    error: Exception | None = None


def refresh(
    stations: DataFrame,
    host: LogHost,
    mirror: Mirror,
    table: TimeTable,
    offsets: OffsetPolicy | None = None,
    after_sync: Callable[[int], None] | None = None,
) -> RefreshResult:
    """Sync all stations from their high-water marks, then merge the mirror into the table, creating storage if needed.

    The entire mirror is merged, so lines written by an interrupted run are picked up by the next. If a full scan
    is too expensive, use :func:`vanelog.plans.incremental.run_incremental_load` to load only new data.

    ``after_sync`` is called with the sync ID before the table is modified and can abort the merge by raising, e.g.
    when too many downloads failed. A concurrent refresh of the same table raises ``UpdateInProgress``.
    """
    offsets = table.create(offsets)
    with table.lock():
        sync_id = sync_stations(
            stations, host, high_water_marks(table.read()), mirror, offsets
        )
        if after_sync:
            after_sync(sync_id)
        return RefreshResult(
            sync_id,
            merge_lines(mirror.lines(), table, ConflictPolicy.SOURCE_WINS, offsets),
        )


def poll(
    update_fn: Callable[[], object],
    interval_seconds: float = POLL_INTERVAL_SECONDS,
    cycles: int | None = None,
) -> Iterator[PollCycle]:
    """Call ``update_fn`` repeatedly, sleeping between calls, and yield each cycle. Failures do not stop polling."""
    for cycle_number in islice(count(1), cycles):
        if cycle_number > 1:
            time.sleep(interval_seconds)
        try:
            cycle = PollCycle(cycle_number, result=update_fn())
        except Exception as error:
            log.exception("refresh cycle %d failed", cycle_number)
            cycle = PollCycle(cycle_number, error=error)
        yield cycle
