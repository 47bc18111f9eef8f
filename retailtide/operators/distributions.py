"""Distribution statistics and anomaly detection for tick indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from retailtide.operators.ordering import exact_median
from retailtide.operators.screens import SCREENED_COLUMNS, STRONG_POWER, flow_filter
from retailtide.operators.sessions import with_date
from retailtide.operators.skew import lookup_join
from retailtide.sources.scratch import materialize

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_TRAILING_DAYS = (1, 7, 30)
_SIDE_COLUMNS = {"buy": "i_buy_per_capita", "sell": "i_sell_per_capita"}

# Sketch sizes. These give a rank error of about 0.1% for quantiles (KLL) and a relative error of
# about 0.8% for distinct counts (HLL).
_QUANTILE_SKETCH_SIZE = 4096
_HLL_LG_CONFIG_K = 14


def approx_flow_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate quantiles of the screened indicators, per date and overall.

    Ticks are scanned once to build a KLL sketch per date and indicator. The overall quantiles
    come from merging those sketches.
    """
    sketches = (
        struct(
            lit(metric).alias("metric"),
            F.count(metric).alias("observations"),
            kll_sketch_agg_double(
                col(metric).cast("double"), _QUANTILE_SKETCH_SIZE
            ).alias("sketch"),
        )
        for metric in SCREENED_COLUMNS
    )
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), lit(list(_QUANTILES.values()))
    )
    quantile_cols = (
        get("estimates", index).alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        ticks.groupBy(to_date("ts").alias("date"))
        .agg(array(*sketches).alias("sketches"))
        .select("date", inline("sketches"))
        .filter(col("observations") > 0)
        .withColumn("period", explode(array(col("date").cast("string"), lit("all"))))
        .groupBy("period", "metric")
        .agg(F.sum("observations").alias("observations"), estimates.alias("estimates"))
        .select("period", "metric", "observations", *quantile_cols)
    )


def approx_strong_tickers(ticks: DataFrame) -> DataFrame:
    """Estimate the distinct tickers with a strong tick in each date's trailing 1, 7 and 30 days.

    Ticks are scanned once to build an HLL sketch per date. The sketches are then merged per period.
    """

    def estimate_distinct_tickers(days: int) -> Column:
        sketch = hll_union_agg(when(col("age") < days, col("sketch")), True)
        return hll_sketch_estimate(sketch).alias(f"tickers_{days}d")

    # Hash the ticker first, because HLL sketches ignore empty strings.
    strong_ticker_hash = when(flow_filter(STRONG_POWER), xxhash64("ticker"))
    daily_sketches = (
        with_date(ticks)
        .groupBy("date")
        .agg(
            F.count(strong_ticker_hash).alias("strong_ticks"),
            hll_sketch_agg(strong_ticker_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    day_offsets = explode(sequence(lit(0), lit(max(_TRAILING_DAYS) - 1)))
    same_day_count = F.max(when(col("age") == 0, col("strong_ticks"))).alias(
        "strong_ticks"
    )
    return (
        daily_sketches.withColumn("age", day_offsets)
        .groupBy(date_add("date", "age").alias("date"))
        .agg(same_day_count, *map(estimate_distinct_tickers, _TRAILING_DAYS))
        .filter(isnotnull("strong_ticks"))
    )


def flow_anomalies(
    ticks: DataFrame, threshold: float = 10, min_observations: int = 20
) -> DataFrame:
    """Return ticks whose per-capita value is at least ``threshold`` MADs above the ticker's median.

    The median and the median absolute deviation (MAD) are exact. Both are computed from counts per
    distinct value, which avoids collecting or sorting all ticks of a high-activity ticker.
    """
    group_keys = ["ticker", "side"]
    count = col("count")
    side_structs = (
        struct(lit(side).alias("side"), col(column).alias("per_capita"))
        for side, column in _SIDE_COLUMNS.items()
    )
    values = ticks.select("ticker", "ts", inline(array(*side_structs))).dropna(
        subset="per_capita"
    )
    value_counts = materialize(values.groupBy(*group_keys, "per_capita").count())

    medians = exact_median(value_counts, group_keys, "per_capita", count).filter(
        col("total") >= min_observations
    )
    medians = medians.select(*group_keys, col("median").alias("typical"))
    deviation = col("per_capita") - col("typical")
    abs_deviations = lookup_join(
        value_counts, medians, group_keys, "inner", "per_capita"
    )
    abs_deviations = abs_deviations.select(
        *group_keys, "typical", F.abs(deviation).alias("distance"), "count"
    )
    baselines = exact_median(
        abs_deviations, [*group_keys, "typical"], "distance", count
    )
    baselines = (
        baselines.withColumnRenamed("median", "spread")
        .filter(col("spread") > 0)
        .drop("total")
    )

    scored = lookup_join(values, baselines, group_keys, "inner", "ts")
    scored = scored.withColumn("score", try_divide(deviation, "spread"))
    return scored.filter(col("score") >= threshold).select(
        "ticker", "ts", "side", "per_capita", "typical", "spread", "score"
    )
