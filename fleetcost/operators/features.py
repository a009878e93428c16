"""Per-series model inputs: tree features, splits, sequences, scalers and the training plan.

All per-row features of a series come from one window specification
(partitioned by series, ordered by event time and row id), so lags,
rolling frames and positions plan as one exchange, one sort and one window
pass. Rolling frames are bounded row frames (at most six rows). A series
too large for one task is cut into time chunks, each with a halo of the six
rows before it (see ``series.framed_series``), so the same windows run in
parallel over chunks. Series sizes come from partial aggregations joined
back, never from a window over a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import age_group, month_cos, month_sin, sequence_adequacy, whole_days
from fleetcost.operators.history import dated_series, load_cost_history
from fleetcost.operators.series import frame_window, framed_series, own_rows, position, series_sizes
from fleetcost.operators.work_orders import COST_PARTS


LAGS = (1, 2, 3, 6)
ROLLING = (3, 6)
SEQUENCE_LENGTH = 6

TREE_FEATURES = [
    *COST_PARTS,
    "age_months",
    "mileage_km",
    "mileage_change",
    "age_group",
    "month",
    "quarter",
    "year",
    "day_of_year",
    "days_since_start",
    "month_sin",
    "month_cos",
    *[f"{x}_cost_lag_{k}" for x in ("total", "pm", "cm") for k in LAGS],
    *[f"total_cost_rolling_{s}_{k}" for k in ROLLING for s in ("mean", "std", "max")],
    "had_cost_last_month",
]

SEQUENCE_FEATURES = [*COST_PARTS, "age_months", "mileage_km", "month", "days_since_start"]


def _frame(k: int):
    return frame_window().rowsBetween(1 - k, 0)


def build_features(series_rows: DataFrame, chunked: bool | None = None) -> DataFrame:
    """The 34 tree inputs and the label for every row of every series.

    ``series_rows`` holds row_id, event_ts, subsystem, the four cost parts,
    age_months and mileage_km. Null parts, ages and mileages are 0; the label
    is the recomputed total of the row's own parts.
    """
    zero = F.lit(0.0)
    base = series_rows.select(
        "row_id",
        "subsystem",
        "event_ts",
        *[F.coalesce(F.col(c).cast("double"), zero).alias(c) for c in COST_PARTS],
        F.coalesce(F.col("age_months").cast("double"), zero).alias("age_months"),
        F.col("mileage_km").cast("double").alias("_raw_mileage"),
    ).withColumns(
        {
            "mileage_km": F.coalesce(F.col("_raw_mileage"), zero),
            "_pm": F.col("pm_labour_cost") + F.col("pm_parts_cost"),
            "_cm": F.col("cm_labour_cost") + F.col("cm_parts_cost"),
            "total_cost": F.col("pm_labour_cost") + F.col("pm_parts_cost") + F.col("cm_labour_cost") + F.col("cm_parts_cost"),
        }
    )
    base = framed_series(base, halo=max(LAGS), chunked=chunked)
    w = frame_window()
    month = F.month("event_ts")
    cols: dict[str, Column] = {
        "step": position().cast("int"),
        "mileage_change": F.coalesce(F.col("_raw_mileage") - F.lag("_raw_mileage", 1).over(w), zero),
        "age_group": age_group("age_months"),
        "month": month,
        "quarter": F.quarter("event_ts"),
        "year": F.year("event_ts"),
        "day_of_year": F.dayofyear("event_ts"),
        "days_since_start": whole_days("_start", "event_ts").cast("int"),
        "month_sin": month_sin(month),
        "month_cos": month_cos(month),
    }
    for name, src in (("total", "total_cost"), ("pm", "_pm"), ("cm", "_cm")):
        for k in LAGS:
            cols[f"{name}_cost_lag_{k}"] = F.coalesce(F.lag(src, k).over(w), zero)
    for k in ROLLING:
        cols[f"total_cost_rolling_mean_{k}"] = F.avg("total_cost").over(_frame(k))
        cols[f"total_cost_rolling_std_{k}"] = F.coalesce(F.stddev_samp("total_cost").over(_frame(k)), zero)
        cols[f"total_cost_rolling_max_{k}"] = F.max("total_cost").over(_frame(k))
    cols["had_cost_last_month"] = F.when(F.lag("total_cost", 1).over(w) > 0, 1).otherwise(0).cast("int")
    out = own_rows(base.withColumns(cols))
    return out.select("row_id", "subsystem", "step", "event_ts", *TREE_FEATURES, "total_cost")


def history_features(cost_series: DataFrame) -> DataFrame:
    """build_features over the dated, de-duplicated cost history."""
    return build_features(dated_series(load_cost_history(cost_series)))


def test_rows(n: Column) -> Column:
    """Held-out rows for a series of n rows: max(1, floor(0.3n)) below 10 rows, else ceil(0.2n)."""
    return F.when(n < 10, F.greatest(F.lit(1), F.floor(n * 0.3))).otherwise(F.ceil(n * 0.2)).cast("bigint")


def train_test_split(features: DataFrame) -> DataFrame:
    """Mark each series' last rows 'test' and the rest 'train', by step; no shuffling of rows.

    Series sizes are one small row per series, joined back by key.
    """
    n = F.col("_series_rows")
    return features.join(series_sizes(features), "subsystem").withColumn(
        "split", F.when(F.col("step") >= n - test_rows(n), "test").otherwise("train")
    ).drop("_series_rows")


def sequence_samples(features: DataFrame, length: int = SEQUENCE_LENGTH, chunked: bool | None = None) -> DataFrame:
    """Sliding windows of ``length`` rows, each labelled with the next row's total.

    The inputs of the sample at step k are the rows at steps k-length to k-1,
    gathered by a bounded row frame over framed series, so no series is ever
    collected whole. The first floor(4m/5) of a series' m samples train and
    the rest test.
    """
    row = F.array(*[F.col(c).cast("double") for c in SEQUENCE_FEATURES])
    framed = framed_series(features, halo=length, chunked=chunked)
    inputs = F.collect_list(row).over(frame_window().rowsBetween(-length, -1))
    samples = (
        framed.select(
            "subsystem", "step", "_own", "_series_rows", F.col("row_id").alias("label_row_id"), inputs.alias("inputs"),
            F.col("total_cost").alias("label"),
        )
        .where(F.col("_own") & (F.col("step") >= length))
    )
    m = F.col("_series_rows") - length
    return samples.select(
        "subsystem",
        (F.col("step") - length).cast("int").alias("sample_index"),
        "label_row_id",
        "inputs",
        "label",
        F.when(F.col("step") - length < F.floor(m * 4 / 5), "train").otherwise("test").alias("split"),
    )


def _stats_long(wide: DataFrame, names: list[str], prefix: str = "") -> DataFrame:
    """Unpivot per-subsystem mean/scale columns into one row per feature."""
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(i).alias("feature_index"),
            F.col(f"{prefix}mean_{i}").alias("mean"),
            F.when(F.col(f"{prefix}min_{i}") == F.col(f"{prefix}max_{i}"), F.lit(1.0))
            .otherwise(F.col(f"{prefix}sd_{i}"))
            .alias("scale"),
        )
        for i, name in enumerate(names)
    ]
    return wide.select("subsystem", F.inline(F.array(*rows)))


def _moment_aggs(values: list[Column], prefix: str = "") -> list[Column]:
    aggs = []
    for i, v in enumerate(values):
        aggs += [
            F.avg(v).alias(f"{prefix}mean_{i}"),
            F.stddev_pop(v).alias(f"{prefix}sd_{i}"),
            F.min(v).alias(f"{prefix}min_{i}"),
            F.max(v).alias(f"{prefix}max_{i}"),
        ]
    return aggs


def feature_scaler_stats(split_features: DataFrame) -> DataFrame:
    """Per-subsystem mean, population deviation, min and max of the 34 tree inputs over train rows (wide)."""
    train = split_features.where(F.col("split") == "train")
    return train.groupBy("subsystem").agg(*_moment_aggs([F.col(c).cast("double") for c in TREE_FEATURES]))


def feature_scalers(split_features: DataFrame) -> DataFrame:
    """One row per (subsystem, tree input): train mean and scale (1 for a constant input)."""
    return _stats_long(feature_scaler_stats(split_features), TREE_FEATURES)


def sequence_scalers(samples: DataFrame) -> DataFrame:
    """Mean and scale of the eight sequence inputs and of the label over train samples.

    A series row counts once per train sample that contains it: the inputs of
    every train sample are exploded (a bounded six-fold expansion) before the
    grouped moments. The label goes with the first of them, so it counts once.
    One aggregation serves both, which keeps all of a subsystem's rows in one
    partition for the joins that follow.
    """
    train = samples.where(F.col("split") == "train")
    rows = train.select("subsystem", "label", F.posexplode("inputs").alias("_place", "_row"))
    values = [F.col("_row")[i] for i in range(len(SEQUENCE_FEATURES))]
    label = F.when(F.col("_place") == 0, F.col("label"))
    return _stats_long(rows.groupBy("subsystem").agg(*_moment_aggs([*values, label])), [*SEQUENCE_FEATURES, "label"])


def standardized_features(split_features: DataFrame) -> DataFrame:
    """The 34 tree inputs of every row, standardised with its own series' train statistics.

    The statistics are one row per subsystem, joined on the subsystem key;
    series without a train row have no statistics and drop out.
    """
    stats = feature_scaler_stats(split_features)
    scale = [
        F.when(F.col(f"min_{i}") == F.col(f"max_{i}"), F.lit(1.0)).otherwise(F.col(f"sd_{i}")).alias(f"scale_{i}")
        for i in range(len(TREE_FEATURES))
    ]
    stats = stats.select("subsystem", *[F.col(f"mean_{i}") for i in range(len(TREE_FEATURES))], *scale)
    joined = split_features.join(stats, "subsystem")
    features = F.array(
        *[(F.col(c).cast("double") - F.col(f"mean_{i}")) / F.col(f"scale_{i}") for i, c in enumerate(TREE_FEATURES)]
    )
    return joined.select("row_id", "subsystem", "split", features.alias("features"), F.col("total_cost").alias("label"))


# Tree settings by series length: (lower bound of n, trees, forest depth, boost depth, learning rate, L1, L2).
SIZE_TIERS = [
    (0, 50, 2, 1, 0.01, 0.5, 2.0),
    (10, 50, 5, 3, 0.05, 0.1, 1.0),
    (30, 50, 6, 4, 0.07, 0.1, 1.0),
    (50, 100, 8, 5, 0.08, 0.01, 0.5),
    (100, 100, 10, 6, 0.1, 0.01, 0.5),
]


def size_tier(n: Column) -> Column:
    """The tree settings struct for a series of n rows."""
    expr = None
    for low, trees, fdepth, bdepth, lr, l1, l2 in reversed(SIZE_TIERS):
        value = F.struct(
            F.lit(trees).alias("trees"),
            F.lit(fdepth).alias("forest_depth"),
            F.lit(bdepth).alias("boost_depth"),
            F.lit(lr).alias("learning_rate"),
            F.lit(l1).alias("l1"),
            F.lit(l2).alias("l2"),
        )
        expr = F.when(n >= low, value) if expr is None else expr.when(n >= low, value)
    return expr


def training_plan(features: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Per series: which models to train, split sizes and tree settings, before any fit."""
    n = F.col("n")
    m = F.greatest(n - length, F.lit(0))
    per = features.groupBy("subsystem").agg(F.count("*").alias("n"))
    tier = size_tier(n)
    return per.select(
        "subsystem",
        "n",
        F.when(n >= length + 2, "LSTM").when(n >= 2, "ML_ONLY").alias("model_type"),
        F.when(n == 1, "too_short").otherwise("ok").alias("status"),
        (n - test_rows(n)).alias("tree_train"),
        test_rows(n).alias("tree_test"),
        F.floor(m * 4 / 5).cast("bigint").alias("seq_train"),
        (m - F.floor(m * 4 / 5)).cast("bigint").alias("seq_test"),
        tier["trees"].alias("trees"),
        tier["forest_depth"].alias("forest_depth"),
        tier["boost_depth"].alias("boost_depth"),
        tier["learning_rate"].alias("learning_rate"),
        tier["l1"].alias("l1"),
        tier["l2"].alias("l2"),
        F.greatest(F.lit(2), F.floor((n - test_rows(n)) / 5)).cast("bigint").alias("min_split"),
    ).withColumn("adequacy", sequence_adequacy("seq_train"))


def finite_rows(rows: DataFrame) -> DataFrame:
    """Feature rows whose inputs and total are all finite.

    Applied before the split and the scalers: one infinite cost in a mean or
    deviation would otherwise make every row of its series unusable.
    """
    inputs = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in [*TREE_FEATURES, "total_cost"]])
    return rows.where(F.forall(inputs, lambda x: F.abs(x) < F.lit(float("inf"))))


def renumber_steps(rows: DataFrame, chunked: bool | None = None) -> DataFrame:
    """Number the rows of each series from 0 again, after rows were dropped.

    Splits and windows count on steps without gaps.
    """
    return own_rows(framed_series(rows, halo=0, chunked=chunked).withColumn("step", position().cast("int")))


def drop_non_finite(rows: DataFrame, vector: str = "features", label: str = "label", min_rows: int = 1) -> DataFrame:
    """Drop rows with a NaN or infinite input or label, then series left with fewer than ``min_rows`` rows."""
    finite = F.forall(F.col(vector), lambda x: F.abs(x) < F.lit(float("inf"))) & (F.abs(F.col(label)) < F.lit(float("inf")))
    kept = rows.where(finite)
    if min_rows <= 1:
        return kept
    sizes = kept.groupBy("subsystem").agg(F.count("*").alias("_rows")).where(F.col("_rows") >= min_rows)
    return kept.join(sizes.select("subsystem"), "subsystem", "left_semi")


def naive_baseline(features: DataFrame, window: int = 6, chunked: bool | None = None) -> DataFrame:
    """Test rows scored by the mean total of the up to ``window`` rows before them (0 when none)."""
    framed = framed_series(features, halo=window, chunked=chunked)
    previous = F.avg("total_cost").over(frame_window().rowsBetween(-window, -1))
    scored = own_rows(framed.withColumn("prediction", F.coalesce(previous, F.lit(0.0))))
    split = train_test_split(scored)
    return split.where(F.col("split") == "test").select("subsystem", "row_id", F.col("total_cost").alias("label"), "prediction")


def regression_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, MAE and R² of (label, prediction) per key.

    R² is null below two rows; with a constant label it is 1 when every
    prediction is exact and 0 otherwise; else 1 - SSE / SST.
    """
    err = F.col("label") - F.col("prediction")
    per = scored.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("label").alias("_var"),
        F.min("label").alias("_min"),
        F.max("label").alias("_max"),
        F.count_if(err != 0).alias("_misses"),
    )
    r2 = (
        F.when(F.col("rows") < 2, F.lit(None).cast("double"))
        .when(F.col("_min") == F.col("_max"), F.when(F.col("_misses") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("rows")))
    )
    return per.select(*keys, "rows", "mae", r2.alias("r2"))


def naive_baseline_metrics(features: DataFrame) -> DataFrame:
    metrics = regression_metrics(naive_baseline(features), ["subsystem"])
    return metrics.select("subsystem", F.col("rows").alias("test_rows"), "mae", "r2")


__all__ = [
    "SEQUENCE_FEATURES",
    "TREE_FEATURES",
    "build_features",
    "dated_series",
    "feature_scalers",
    "history_features",
    "naive_baseline_metrics",
    "regression_metrics",
    "sequence_samples",
    "sequence_scalers",
    "standardized_features",
    "train_test_split",
    "training_plan",
]
