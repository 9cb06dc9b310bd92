"""Build and maintain the star schema in gold."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.errors import IntegrityError
from ledgerloom.plans import dimensions
from ledgerloom.plans.dimensions import ACCOUNT, CUSTOMER, Dimension
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.history import Commit
from ledgerloom.sources.lake import Lake

FACTS = "fact_posting"
DATES = "dim_date"


def load_dimension(lake: Lake, dimension: Dimension, rows: DataFrame) -> Commit:
    """Upsert the silver ``rows`` into a dimension, preserving existing surrogate keys."""
    table = lake.gold(dimension.table)
    if not table.exists():
        return table.overwrite(dimension.first_load(rows))
    current = table.read()
    max_key = current.agg(F.max(dimension.key)).first()[0]
    return table.merge(dimension.changes(current, rows, max_key), dimension.upsert())


def run_star(
    lake: Lake, customers: DataFrame, accounts: DataFrame, postings: DataFrame
) -> Commit:
    """Load the dimensions and rebuild the fact table, committing it only if all keys resolve."""
    loads = ((CUSTOMER, customers), (ACCOUNT, accounts))
    run_in_parallel(
        lake.spark, (partial(load_dimension, lake, *load) for load in loads)
    )
    dimensions_by_key = {
        dim.key: lake.gold(dim.table).read() for dim in (ACCOUNT, CUSTOMER)
    }

    def load_dates_and_validate_keys(_commit: Commit, facts: DataFrame) -> None:
        dates = lake.gold(DATES)
        dates.overwrite(dimensions.calendar(facts))
        if missing := dimensions.find_missing_dimension_keys(
            facts, {**dimensions_by_key, "date_key": dates.read()}
        ).first():
            raise IntegrityError(
                f"{FACTS} has {missing.key} {missing.value}, which its dimension lacks"
            )

    table = replace(lake.gold(FACTS), audit=load_dates_and_validate_keys)
    return table.overwrite(
        dimensions.build_posting_facts(postings, *dimensions_by_key.values())
    )


def read_star(lake: Lake) -> DataFrame:
    """Return the fact table joined with the main attributes of all three dimensions."""
    tables = (
        lake.gold(name).read() for name in (FACTS, DATES, ACCOUNT.table, CUSTOMER.table)
    )
    return dimensions.denormalize_facts(*tables)
