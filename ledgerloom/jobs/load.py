"""End-to-end load from landing files to the gold marts."""

from ledgerloom.jobs.bronze import run_bronze
from ledgerloom.jobs.gold import run_gold
from ledgerloom.jobs.silver import run_silver
from ledgerloom.sources.history import Batch
from ledgerloom.sources.lake import Lake

LAYERS = ("bronze", "silver", "gold")


def run_load(
    lake: Lake, landing_root: str, number: int, through: str = "gold"
) -> dict[str, int]:
    """Run the layers up to and including ``through``; return row counts keyed by ``layer/name``.

    ``number`` identifies the load and must increase with each one; a date such as 20260301 works
    well. Rerunning the same number resumes that load, skipping tables it has already written.
    """
    layers = LAYERS[: LAYERS.index(through) + 1]
    lake = lake.in_batch(Batch("full-load", number))
    row_counts = {
        f"bronze/{report.table_name}": report.row_count
        for report in run_bronze(lake, landing_root)
    }
    if "silver" in layers:
        row_counts |= {
            f"silver/{report.table_name}": report.silver_rows
            for report in run_silver(lake)
        }
    if "gold" in layers:
        row_counts |= {
            f"gold/{name}": commit.output_rows
            for name, commit in run_gold(lake).items()
        }
    return row_counts
