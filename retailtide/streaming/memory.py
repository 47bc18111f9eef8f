"""State persisted between batches, since a later batch may add rows for the same timestamp."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from retailtide.functions.clock import interval_since_epoch
from retailtide.operators.histories import get_dates_and_span
from retailtide.operators.skew import lookup_join
from retailtide.schemas import Table
from retailtide.sources.store import Dates, Load, TimeSpan, Version


@dataclass(frozen=True)
class StateUpdate:
    """A batch's new rows, their dates and timestamps, and ``earlier`` rows at those timestamps."""

    arrived: DataFrame
    dates: Dates
    span: TimeSpan | None
    times: DataFrame
    earlier: DataFrame

    @property
    def so_far(self) -> DataFrame:
        return self.earlier.unionByName(self.arrived)


def define_state_table(name: str, columns: Mapping[str, str], time_col: str) -> Table:
    """Define a state table for use with ``update_state``.

    The timestamp is also stored as a number, since Spark cannot skip files on a ``timestamp_ntz``.
    """
    return Table(name, {**columns, "second": "bigint"}, dated_by=time_col)


def update_state(
    load: Load, table: Table, df: DataFrame, rebalance: bool = True
) -> StateUpdate:
    """Append a batch to a state table and look up earlier rows with the same timestamps.

    Only batches with overlapping time ranges are read, so the cost does not grow with history.
    Input that is already range-partitioned by time does not need ``rebalance``.
    """
    time_col = table.dated_by
    write_result = load.append(
        table, df.withColumn("second", interval_since_epoch(col(time_col))), rebalance
    )
    dates, span = get_dates_and_span(write_result.rows, table)
    load.note_span(table, write_result, span)
    state_df = Version(load.store).read(table, dates, span)
    if span:
        bounds = (
            interval_since_epoch(lit(bound).cast("timestamp_ntz")).cast("bigint")
            for bound in span
        )
        state_df = state_df.filter(col("second").between(*bounds))
    timestamps_df = write_result.rows.select(time_col).distinct()
    previous_df = lookup_join(
        state_df.drop("second"), timestamps_df, [time_col], "left_semi", "ticker"
    )
    return StateUpdate(
        write_result.rows.drop("second"), dates, span, timestamps_df, previous_df
    )
