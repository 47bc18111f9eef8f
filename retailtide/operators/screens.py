"""Screens for tickers with strong current retail buying, confirmed by their recent sessions.

Live quotes are evaluated on unrounded indicators and history on stored values, so a buy value of
15.4 passes today but does not count as a hit tomorrow. Nulls fail every comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    nullif,
    posexplode,
    struct,
    when,
)

from retailtide.operators.bars import (
    date_asc_window,
    get_latest_sessions,
    filter_to_lookback,
)
from retailtide.operators.lists import get_all_list_members
from retailtide.operators.ordering import with_row_number
from retailtide.operators.rows import with_indicators
from retailtide.operators.skew import lookup_join
from retailtide.schemas import BAR_KEY
from retailtide.sources.scratch import materialize

STRONG_POWER = 1.5
MIN_BUY = 15
MIN_SELL = 10

SCREENED_COLUMNS = ("i_buy_pow", "i_buy_per_capita", "i_sell_per_capita")


def flow_conditions(
    min_power: float, min_buy: float, min_sell: float
) -> dict[str, Column]:
    """Return named predicates for minimum buyer power (inclusive) and per-capita values (exclusive)."""
    return {
        "power": col("i_buy_pow") >= min_power,
        "buy": col("i_buy_per_capita") > min_buy,
        "sell": col("i_sell_per_capita") > min_sell,
    }


def limit_conditions(
    at_limit: bool, price_col: str, limit_col: str
) -> dict[str, Column]:
    """Return named predicates on the upper price limit.

    The ticker must not be locked at the limit all day, and its last price must equal the limit
    if ``at_limit`` is true, or differ from it otherwise.
    """
    return {
        "locked": col("low") < col(limit_col),
        "limit": (col(price_col) == col(limit_col)) == at_limit,
    }


def flow_filter(
    min_power: float, min_buy: float = MIN_BUY, min_sell: float = MIN_SELL
) -> Column:
    return reduce(and_, flow_conditions(min_power, min_buy, min_sell).values())


def limit_filter(at_limit: bool, price_col: str, limit_col: str) -> Column:
    return reduce(and_, limit_conditions(at_limit, price_col, limit_col).values())


@dataclass(frozen=True)
class Screen:
    """Criteria for a ticker's current quote. Trading at the upper limit indicates a buy queue."""

    name: str
    min_power: float
    at_limit: bool
    min_buy: float = MIN_BUY
    min_sell: float = MIN_SELL

    def passes(self, price_col: str, limit_col: str) -> Column:
        has_strong_flow = flow_filter(self.min_power, self.min_buy, self.min_sell)
        return has_strong_flow & limit_filter(self.at_limit, price_col, limit_col)


@dataclass(frozen=True)
class PersistenceRule:
    """Criteria for a ticker's history: at least ``min_hits`` hits in its last ``sessions`` bars."""

    sessions: int = 5
    min_hits: int = 4
    min_power: float = 1
    min_buy: float = MIN_BUY
    min_sell: float = 5

    def is_hit(self) -> Column:
        has_strong_flow = flow_filter(self.min_power, self.min_buy, self.min_sell)
        return coalesce(has_strong_flow & (col("low") < col("up_level")), lit(False))

    def trailing_hits(self) -> Column:
        """Count hits over a trailing window of ``sessions`` bars, including the current bar."""
        trailing_window = date_asc_window().rowsBetween(1 - self.sessions, 0)
        return count_if(self.is_hit()).over(trailing_window).cast("int")


QUEUE_SCREEN = Screen("queue", STRONG_POWER, at_limit=True)
NON_QUEUE_SCREEN = Screen("non_queue", 1, at_limit=False)
STRONG_NON_QUEUE_SCREEN = Screen("strong_non_queue", STRONG_POWER, at_limit=False)
SCREENS = (QUEUE_SCREEN, NON_QUEUE_SCREEN, STRONG_NON_QUEUE_SCREEN)
DEFAULT_PERSISTENCE_RULE = PersistenceRule()


def get_screen_candidates(
    quotes: DataFrame, screens: Sequence[Screen] = SCREENS
) -> DataFrame:
    """Return one row per quote and screen it passes, before applying the persistence rule."""
    passed_screens = (
        when(screen.passes("close", "day_ul"), screen.name) for screen in screens
    )
    candidates = with_indicators(quotes).select(
        explode(array(*passed_screens)).alias("screen"),
        "ticker",
        "ts",
        "date",
        *SCREENED_COLUMNS,
    )
    return candidates.filter(isnotnull("screen"))


def persistence_count(
    daily: DataFrame, rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE
) -> DataFrame:
    """Count hits in each ticker's own latest bars. Misses do not extend the lookback window."""
    return _count_recent_hits(daily.withColumn("hit", rule.is_hit()), rule)


def confirm_candidates(
    candidates: DataFrame,
    daily: DataFrame,
    rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE,
) -> DataFrame:
    """Filter a single snapshot's candidates to those with enough ``hits`` on or before its date."""
    hit_counts = _count_hits_as_of(candidates, daily, rule)
    return candidates.join(
        hit_counts.filter("confirmed").select("ticker", "hits"), "ticker"
    )


def explain_screen(
    quotes: DataFrame,
    daily: DataFrame,
    screen: Screen,
    rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE,
) -> DataFrame:
    """Report ``hits``, ``failed`` checks and a ``passed`` flag for each quote in one snapshot."""
    quotes = materialize(with_indicators(quotes))
    hit_counts = _count_hits_as_of(quotes, daily, rule).select("ticker", "hits")
    checks = (
        flow_conditions(screen.min_power, screen.min_buy, screen.min_sell)
        | limit_conditions(screen.at_limit, "close", "day_ul")
        | {"history": col("hits") >= rule.min_hits}
    )
    failed_checks = concat_ws(
        ",", *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )
    return (
        quotes.join(hit_counts, "ticker", "left")
        .fillna({"hits": 0})
        .select(
            "ticker",
            *SCREENED_COLUMNS,
            "hits",
            nullif(failed_checks, lit("")).alias("failed"),
            (failed_checks == "").alias("passed"),
        )
    )


def confirm_before_session(
    candidates: DataFrame,
    daily: DataFrame,
    rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE,
) -> DataFrame:
    """Filter candidates from any dates to those with enough ``hits`` strictly before their date.

    This is an as-of join. Distinct candidate (ticker, date) keys are unioned with the bars and
    forward-filled, so each key is looked up once regardless of how many snapshots it passed in.
    ``candidates`` is evaluated several times.
    """
    bars = filter_to_lookback(daily, candidates, rule.sessions)
    bars = bars.select(*BAR_KEY, rule.trailing_hits().alias("hits"))
    timeline = bars.unionByName(
        candidates.select(*BAR_KEY).distinct(), allowMissingColumns=True
    )
    candidates_first_window = date_asc_window().orderBy("date", asc_nulls_first("hits"))
    confirmed_keys = (
        timeline.withColumn(
            "known", last("hits", ignorenulls=True).over(candidates_first_window)
        )
        .filter(isnull("hits") & (col("known") >= rule.min_hits))
        .select(*BAR_KEY, col("known").alias("hits"))
    )
    return candidates.join(confirmed_keys, list(BAR_KEY))


def rank_by_power(candidates: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its screen by ascending power, so the strongest is last."""
    ranked = with_row_number(candidates, ["screen"], ["i_buy_pow", "ticker"])
    return ranked.withColumn("position", col("position").cast("int")).drop("total")


def replay_screens(
    quotes: DataFrame,
    daily: DataFrame,
    screens: Sequence[Screen] = SCREENS,
    rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE,
) -> DataFrame:
    """Replay the screens at every snapshot, using only prior dates' bars to avoid look-ahead bias."""
    columns = ("ts", "screen", "ticker", "i_buy_pow")
    candidates = materialize(
        get_screen_candidates(quotes, screens).select(*columns, "date")
    )
    return confirm_before_session(candidates, daily, rule).select(*columns, "hits")


def with_signals(
    daily: DataFrame,
    screens: Sequence[Screen] = SCREENS,
    rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE,
) -> DataFrame:
    """Add ``hits`` and a ``signals`` array holding each screen's name if the bar passes, else null."""
    is_confirmed = col("hits") >= rule.min_hits
    passed_screens = (
        when(is_confirmed & screen.passes("last", "up_level"), screen.name)
        for screen in screens
    )
    return daily.withColumn("hits", rule.trailing_hits()).withColumn(
        "signals", array(*passed_screens)
    )


def daily_signals(
    daily: DataFrame,
    screens: Sequence[Screen] = SCREENS,
    rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE,
) -> DataFrame:
    """Return one row per bar and passed screen, flagged ``fresh`` unless the prior bar passed too."""
    bars = with_signals(daily, screens, rule).withColumn(
        "before", lag("signals").over(date_asc_window())
    )
    signals = bars.select("*", posexplode("signals").alias("place", "screen"))
    is_new_signal = isnull(get("before", col("place")))
    return signals.filter(isnotnull("screen")).select(
        "date", "screen", "ticker", "i_buy_pow", "hits", is_new_signal.alias("fresh")
    )


def watchlist_summary(
    lists: DataFrame, daily: DataFrame, rule: PersistenceRule = DEFAULT_PERSISTENCE_RULE
) -> DataFrame:
    """Return member counts, net retail inflow and the top ticker by buyer power for each watchlist.

    ``known`` counts members with daily bars, and ``confirmed`` those meeting the persistence rule.
    """
    ticker_stats = _count_recent_hits(
        daily.withColumn("hit", rule.is_hit()),
        rule,
        max_by("i_entered_money", "date").alias("money"),
        max_by("i_buy_pow", "date").alias("power"),
    ).select("ticker", "confirmed", "money", "power")
    members = lookup_join(
        get_all_list_members(lists), ticker_stats, ["ticker"], "left", "list_name"
    )
    power_desc_key = when(isnotnull("power"), struct(-col("power"), "ticker"))
    return members.groupBy("list_name").agg(
        count("*").alias("members"),
        count("confirmed").alias("known"),
        count_if("confirmed").alias("confirmed"),
        F.sum("money").alias("entered_money"),
        F.min(power_desc_key)["ticker"].alias("top_ticker"),
        F.max("power").alias("top_power"),
    )


def _count_hits_as_of(
    quotes: DataFrame, daily: DataFrame, rule: PersistenceRule
) -> DataFrame:
    lookup_keys = quotes.select(
        col("ticker").alias("candidate"), col("date").alias("as_of")
    )
    join_condition = (col("ticker") == col("candidate")) & (col("date") <= col("as_of"))
    bars = filter_to_lookback(
        daily.select(*BAR_KEY, rule.is_hit().alias("hit")), quotes, rule.sessions
    )
    return _count_recent_hits(bars.join(lookup_keys, join_condition, "left_semi"), rule)


def _count_recent_hits(
    daily: DataFrame, rule: PersistenceRule, *extra_aggs: Column
) -> DataFrame:
    hits = count_if("hit")
    return (
        get_latest_sessions(daily, rule.sessions)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("bars"),
            hits.cast("int").alias("hits"),
            (hits >= rule.min_hits).alias("confirmed"),
            *extra_aggs,
        )
    )
