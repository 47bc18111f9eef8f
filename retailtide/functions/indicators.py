"""Retail order-flow indicators.

In feed columns, the suffix ``_r`` means retail and ``_i`` institutional. In indicator columns, the
prefix ``i_`` means "individual", i.e. retail. A null input or a zero divisor yields null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, log, when

from retailtide.functions.numbers import clip, safe_ratio

# Prices are in rials and money indicators in millions of tomans.
MONEY_UNIT = 1e7


def buyer_power() -> Column:
    """Return volume per retail buyer over volume per retail seller; above 1, buyers are larger."""
    per_buyer = safe_ratio(col("vol_buy_r"), col("no_buy_r"))
    per_seller = safe_ratio(col("vol_sell_r"), col("no_sell_r"))
    return safe_ratio(per_buyer, per_seller)


def per_capita(shares: Column, traders: Column, unit: float = MONEY_UNIT) -> Column:
    """Return the traded value per trader, at the official price."""
    return safe_ratio(shares * col("final"), traders) / unit


def buy_per_capita(unit: float = MONEY_UNIT) -> Column:
    """Return the value bought per retail buyer."""
    return per_capita(col("vol_buy_r"), col("no_buy_r"), unit)


def sell_per_capita(unit: float = MONEY_UNIT) -> Column:
    """Return the value sold per retail seller."""
    return per_capita(col("vol_sell_r"), col("no_sell_r"), unit)


def net_retail_inflow(unit: float = MONEY_UNIT) -> Column:
    """Return the net retail money inflow, positive when institutions sell to retail traders."""
    return (col("vol_sell_i") - col("vol_buy_i")) * col("final") / unit


def retail_ratios() -> tuple[Column, Column]:
    """Return retail buy volume and retail sell volume as fractions of total volume."""
    volume = col("volume")
    return safe_ratio(col("vol_buy_r"), volume), safe_ratio(col("vol_sell_r"), volume)


def build_indicator_columns(unit: float = MONEY_UNIT) -> dict[str, Column]:
    """Return all six indicators, unrounded and keyed by column name."""
    buy_ratio, sell_ratio = retail_ratios()
    return {
        "i_buy_pow": buyer_power(),
        "i_buy_per_capita": buy_per_capita(unit),
        "i_sell_per_capita": sell_per_capita(unit),
        "i_entered_money": net_retail_inflow(unit),
        "i_buy_ratio": buy_ratio,
        "i_sell_ratio": sell_ratio,
    }


def log_power() -> Column:
    """Return the log of stored buyer power (symmetric about 0), or null unless it is positive."""
    return when(col("i_buy_pow") > 0, log("i_buy_pow"))


def clipped_log_power() -> Column:
    """Clip ``log_power`` at about 20:1 for models; larger ratios are driven by a few traders."""
    return clip(log_power(), 3.0)


def net_buy_ratio() -> Column:
    """Return net retail buying as a fraction of total volume, clipped to [-1, 1]."""
    return clip(col("i_buy_ratio") - col("i_sell_ratio"), 1.0)


def queue_side(price: Column) -> Column:
    """Return ``buy`` at the daily upper price limit, else ``sell`` at the lower one, else null."""
    return when(price == col("up_level"), "buy").when(
        price == col("down_level"), "sell"
    )
