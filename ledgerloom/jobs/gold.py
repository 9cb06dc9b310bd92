"""Silver to gold: build the marts, or refresh them after silver changes.

Each mart commit records the version of every silver table it was computed from.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from ledgerloom.operators.compare import diff_rows
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans import ledger, marts
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.history import Commit, TableLayout
from ledgerloom.sources.lake import Lake
from ledgerloom.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A gold table that ``build`` computes from the silver ``sources``.

    A mart can be refreshed incrementally if its ``layout`` is date-based and each day depends only
    on source rows for that day, or if each value of its ``group`` column depends only on source
    rows with that value.
    """

    name: str
    sources: tuple[str, ...]
    build: Callable[..., DataFrame]
    layout: TableLayout = TableLayout()
    group: str | None = None


CUSTOMER_360 = Mart(
    name="gold_customer_360",
    sources=("customers", "accounts"),
    build=marts.customer_360,
    group="customer_id",
)
DAILY_MOVEMENTS = Mart(
    name="gold_daily_movements",
    sources=("transactions",),
    build=marts.daily_movements,
    layout=TableLayout(
        dated_by="movement_date", sorted_by=("movement_date", "transaction_type")
    ),
)
POSTINGS = Mart(
    name="ledger_postings",
    sources=("transactions",),
    build=ledger.to_postings,
    layout=TableLayout(dated_by="transaction_date"),
)
MARTS = (CUSTOMER_360, DAILY_MOVEMENTS)


def run_gold(lake: Lake, selected_marts: Sequence[Mart] = MARTS) -> dict[str, Commit]:
    """Rebuild the marts. If a silver table is missing, raise before writing any of them."""
    jobs = [
        partial(_rebuild, lake, mart, _get_latest_versions(lake, mart))
        for mart in selected_marts
    ]
    commits = run_in_parallel(lake.spark, jobs)
    return {
        mart.name: commit for mart, commit in zip(selected_marts, commits, strict=True)
    }


def find_stale_sources(lake: Lake, mart: Mart) -> dict[str, tuple[int, int]]:
    """Return the (processed, latest) versions of each source changed since the mart read it."""
    processed = lake.gold(mart.name).current().notes
    latest = _get_latest_versions(lake, mart)
    return {
        name: (processed[name], version)
        for name, version in latest.items()
        if processed[name] != version
    }


def refresh(lake: Lake, mart: Mart) -> Commit | None:
    """Refresh a mart incrementally or in full, whichever is cheaper; no-op if it is up to date."""
    table = lake.gold(mart.name)
    if table.exists() and table.current().notes.keys() == set(mart.sources):
        if not find_stale_sources(lake, mart):
            log.info("%s is up to date", mart.name)
            return None
        if _should_refresh_incrementally(lake, mart):
            return refresh_mart(lake, mart)
    return _rebuild(lake, mart, _get_latest_versions(lake, mart))


def refresh_mart(lake: Lake, mart: Mart) -> Commit:
    """Recompute the days or groups affected by newer silver versions and merge them into the mart.

    They are recomputed from source rather than adjusted by deltas, so a deleted NaN or very large
    amount leaves no residual error and the mart never drifts from a full rebuild.
    """
    table = lake.gold(mart.name)
    latest = _get_latest_versions(lake, mart)
    processed = table.current().notes
    if mart.layout.dated_by:
        days = _get_changed_days(
            lake, {name: (processed[name], version) for name, version in latest.items()}
        )
        inputs = (
            lake.silver(name).read_days(days, version)
            for name, version in latest.items()
        )
        return table.merge_days(days, mart.build(*inputs), notes=latest)

    changes = (
        lake.silver(name).read_unshared(processed[name], version)
        for name, version in latest.items()
    )
    groups = union_all(diff_rows(*change).select(mart.group) for change in changes)
    groups = materialize(groups.distinct())
    sources = (lake.silver(name).read(version) for name, version in latest.items())
    inputs = (
        lookup_join(source, groups, mart.group, "semi", nulls_match=True)
        for source in sources
    )
    return table.merge_groups(groups, mart.build(*inputs), notes=latest)


def build_audit_report(
    lake: Lake, limit: int = marts.AUDIT_ROWS
) -> dict[str, DataFrame]:
    """Preview each existing mart: the top customers by balance and the earliest movements."""
    views = {
        CUSTOMER_360.name: marts.richest_customers,
        DAILY_MOVEMENTS.name: marts.earliest_movements,
    }
    existing = (name for name in views if lake.gold(name).exists())
    return {name: views[name](lake.gold(name).read(), limit) for name in existing}


def _get_latest_versions(lake: Lake, mart: Mart) -> dict[str, int]:
    return {name: lake.silver(name).current().version for name in mart.sources}


def _get_changed_days(
    lake: Lake, version_ranges: Mapping[str, tuple[int, int]]
) -> set[str] | None:
    """Return the days changed in the given silver version ranges, or None if all may have."""
    commits = (
        lake.silver(name).history.between(*bounds)
        for name, bounds in version_ranges.items()
    )
    days = [commit.changed_days for commit in chain.from_iterable(commits)]
    return None if None in days else set(chain.from_iterable(days))


def _should_refresh_incrementally(lake: Lake, mart: Mart) -> bool:
    """Return False if the mart's schema would change or a source would need a full-table diff."""
    stale = find_stale_sources(lake, mart)
    table = lake.gold(mart.name)

    def has_shared_paths(name: str) -> bool:
        old_paths, new_paths = (
            lake.silver(name).history.at(version).paths for version in stale[name]
        )
        return not set(old_paths).isdisjoint(new_paths)

    if mart.layout.dated_by:
        is_incremental = (
            table.current().layout.dated_by
            and _get_changed_days(lake, stale) is not None
        )
    else:
        is_incremental = mart.group and all(map(has_shared_paths, stale))
    empty_sources = (lake.silver(name).read().limit(0) for name in mart.sources)
    return (
        bool(is_incremental)
        and mart.build(*empty_sources).dtypes == table.read().dtypes
    )


def _rebuild(lake: Lake, mart: Mart, versions: Mapping[str, int]) -> Commit:
    df = mart.build(
        *(lake.silver(name).read(version) for name, version in versions.items())
    )
    table = lake.gold(mart.name)
    return table.overwrite(df, replace_schema=True, layout=mart.layout, notes=versions)
