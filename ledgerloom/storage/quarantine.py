"""Quarantine for rejected rows and files, stored with the reason so that they can be fixed."""

import logging
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.errors import RejectedRowsError
from ledgerloom.parallel import run_in_parallel
from ledgerloom.storage.store import TableStore

QUARANTINE = "quarantine"

_log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """Input split into valid and invalid rows. `rejected` has a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def quarantine_rejects(
    store: TableStore, rejects: Mapping[str, DataFrame], strict: bool = False
) -> None:
    """Write each set of rejects to `quarantine/<name>` and log the counts by reason.

    In strict mode any reject raises RejectedRowsError, but only after all rejects are written.
    """
    quarantine = store.section(QUARANTINE)

    def write_rejects(name: str) -> Counter[str]:
        counts = dict(
            quarantine.replace(name, rejects[name]).groupBy("reason").count().collect()
        )
        if counts:
            _log.warning("Set aside in %s: %s", quarantine.root / name, counts)
        return Counter(counts)

    reject_counts = sum(
        run_in_parallel(store.spark, rejects, write_rejects).values(), Counter()
    )
    if strict and reject_counts:
        raise RejectedRowsError(reject_counts)
