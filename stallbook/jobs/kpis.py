"""KPI job: maintain daily seller revenue, rolling averages and drop flags in the KPI table."""

from collections.abc import Collection, Container
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.days import (
    ALL_DAYS,
    DateRange,
    is_in_days,
    day_literal,
    collect_distinct_days,
)
from stallbook.operators.kpis import (
    kpi_changes,
    trailing_seller_days,
    seller_days,
    with_kpis,
)
from stallbook.operators.merge import union_by_name
from stallbook.schemas import MONEY_SUM, SELLER_KPIS, TableSpec
from stallbook.session import checkpoint
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse

# A rolling average can span any number of days. To avoid a full scan, the days `before` a cutoff are compacted to each
# seller's trailing rows once more than `MAX_UNCOMPACTED_DAYS` accumulate. A late-arriving order invalidates cutoffs
# after its date, so extra cutoffs are kept at the start of each of the last `N_MONTHLY_CUTOFFS` months.
TAIL_COLUMNS = {"seller_id": "string", "dt": "date", "revenue": MONEY_SUM}
KPI_TAILS = TableSpec(
    "seller_revenue_tails",
    {**TAIL_COLUMNS, "before": "date"},
    key=(*SELLER_KPIS.key, "before"),
    day_column="before",
)
MAX_UNCOMPACTED_DAYS = 14
N_MONTHLY_CUTOFFS = 3


def run_kpi_day(warehouse: Warehouse, facts: DataFrame, run_date: date) -> None:
    """Overwrite one day's KPIs. Later days get updated rolling averages but keep their published flags."""
    backfill_kpis(warehouse, facts, DateRange.of(run_date))


def backfill_kpis(
    warehouse: Warehouse,
    facts: DataFrame,
    period: DateRange = ALL_DAYS,
    restate_flags: bool = False,
) -> None:
    """Overwrite the KPIs for `period` in one pass. Equivalent to running each day in order."""
    store_seller_days(
        warehouse, seller_days(facts.filter(period.covers("dt"))), period, restate_flags
    )


def refresh_kpis(
    warehouse: Warehouse, facts: DataFrame, changed_days: Collection[date]
) -> DataFrame:
    """Recompute all rolling averages and flags affected by fact changes on `changed_days`.

    Returns the inserted, updated and deleted rows with a non-null seller ID.
    """
    previous_snapshot = warehouse.table(SELLER_KPIS)
    updates = seller_days(facts.filter(is_in_days("dt", changed_days)))
    rewritten_days = store_seller_days(
        warehouse, updates, changed_days, restate_flags=True
    )
    return kpi_changes(
        previous_snapshot.read(rewritten_days),
        warehouse.table(SELLER_KPIS).read(rewritten_days),
    )


def store_seller_days(
    warehouse: Warehouse,
    updates: DataFrame,
    days: DateRange | Collection[date],
    restate_flags: bool,
) -> Container[date]:
    """Overwrite `days` with the daily seller totals in `updates` and propagate changes to later days in one write.

    Other days reuse their stored revenue, so their facts are not rescanned. Later partitions are rewritten only
    if their values change. Returns all rewritten days.

    Args:
        restate_flags: also recompute the flags of later days instead of keeping their published values.
    """
    table = warehouse.table(SELLER_KPIS)
    affected_range = DateRange(
        days.first if isinstance(days, DateRange) else min(days, default=date.max)
    )
    later_days = {
        day for day in table.days() if day in affected_range and day not in days
    }
    metrics = F.struct("revenue", "n_orders", "rolling", "drop_flag")
    later_kpis = table.read(later_days).withColumn("published", metrics)
    kpis = with_kpis(
        union_by_name(
            [
                later_kpis,
                updates,
                _load_lookback_rows(warehouse, table, affected_range.first),
            ]
        )
    ).filter(affected_range.covers("dt"))
    if not later_days:
        table.replace_days(kpis, days)
        return days

    if not restate_flags:
        kpis = kpis.withColumn(
            "drop_flag", F.coalesce("published.drop_flag", "drop_flag")
        )
    kpis = checkpoint(
        kpis.withColumn("differs", ~F.col("published").eqNullSafe(metrics)).drop(
            "published"
        )
    )
    changed_days = collect_distinct_days(kpis.filter("differs"))
    rewritten_days = {*changed_days, *(day for day in table.days() if day in days)}
    table.replace_days(kpis.filter(is_in_days("dt", changed_days)), rewritten_days)
    return rewritten_days


def _load_lookback_rows(
    warehouse: Warehouse, kpi_table: Table, first_day: date
) -> DataFrame:
    """Load daily seller revenue before `first_day`, including all rows needed for rolling averages from that day on.

    Starts from the latest cutoff whose preceding partitions have not changed since it was compacted.
    """
    prior_versions = {
        day: version
        for day, version in sorted(kpi_table.versions().items())
        if day < first_day
    }
    if len(prior_versions) <= MAX_UNCOMPACTED_DAYS:
        return kpi_table.read(prior_versions).select(*TAIL_COLUMNS)

    tails_table = warehouse.table(KPI_TAILS)
    state = warehouse.notes(KPI_TAILS.name)

    def compute_fingerprint(cutoff: date) -> str:
        versions = [
            tails_table.versions().get(cutoff, ""),
            *(version for day, version in prior_versions.items() if day < cutoff),
        ]
        return sha256(" ".join(versions).encode()).hexdigest()

    cutoffs_desc = (
        cutoff for cutoff in reversed(tails_table.days()) if cutoff <= first_day
    )
    start = next(
        (
            cutoff
            for cutoff in cutoffs_desc
            if state.content.get(str(cutoff)) == compute_fingerprint(cutoff)
        ),
        date.min,
    )
    uncompacted_days = [day for day in prior_versions if day >= start]
    history = union_by_name(
        df.select(*TAIL_COLUMNS)
        for df in (kpi_table.read(uncompacted_days), tails_table.read([start]))
    )
    if len(uncompacted_days) <= MAX_UNCOMPACTED_DAYS:
        return history

    month_starts = sorted({day.replace(day=1) for day in uncompacted_days})[1:][
        -N_MONTHLY_CUTOFFS:
    ]
    cutoffs = sorted({*month_starts, first_day})
    history_by_cutoff = history.withColumn(
        "before", F.explode(F.array(*map(day_literal, cutoffs)))
    ).filter("dt < before")
    stale_cutoffs = [cutoff for cutoff in tails_table.days() if cutoff.day > 1]
    tails_table.replace_days(
        trailing_seller_days(history_by_cutoff, within=["before"]),
        {*cutoffs, *stale_cutoffs},
    )
    retained_fingerprints = {
        cutoff: fingerprint
        for cutoff, fingerprint in state.content.items()
        if cutoff not in map(str, stale_cutoffs)
    }
    state.save(
        retained_fingerprints
        | {str(cutoff): compute_fingerprint(cutoff) for cutoff in cutoffs}
    )
    return tails_table.read([first_day]).select(*TAIL_COLUMNS)
