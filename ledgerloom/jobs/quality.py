"""Quarantine every row rejected from silver, along with its rejection reason."""

import logging
from collections.abc import Sequence

from ledgerloom.entities import ENTITIES, Entity
from ledgerloom.operators.frames import union_with_label
from ledgerloom.plans import quality
from ledgerloom.sources.lake import Lake

log = logging.getLogger(__name__)

REJECTED_ROWS = "rejected_rows"


def quarantine_rejections(
    lake: Lake, entities: Sequence[Entity] = ENTITIES
) -> dict[tuple[str, str], int]:
    """Quarantine all bronze rows rejected from silver and return counts by table and reason."""
    rejected = {
        e.name: quality.rejections(lake.bronze(e.name).read(), e) for e in entities
    }
    table = lake.quarantine(REJECTED_ROWS)
    table.overwrite(union_with_label(rejected, "table_name"))
    summary = table.read().groupBy("table_name", "reason").count().collect()
    counts = {(name, reason): row_count for name, reason, row_count in sorted(summary)}
    log.info("rejected rows: %s", counts)
    return counts
