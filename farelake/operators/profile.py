"""Column profiles: descriptive statistics, histograms and correlations.

All statistics except exact quartiles come from one aggregate, folded per
task before any shuffle.  Exact quartiles need the values in order; they
are found without gathering a column into one task: values are counted,
range-partitioned and checkpointed, and each value's rank is a running
count within its range plus the counts of the ranges before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.sources.checkpoints import materialize

QUARTILES = (0.25, 0.5, 0.75)
_LABELS = ("p25", "p50", "p75")

DESCRIBE_SCHEMA = (
    "column_name string, n bigint, n_null bigint, mean double, stddev double, "
    "min double, p25 double, p50 double, p75 double, max double"
)


def _as_double(name: str) -> Column:
    return F.col(name).cast(T.DoubleType())


def _moments(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None) -> DataFrame:
    """One row per column with count, NULL count, mean, sample stddev, min and max."""
    aggs = []
    for i, name in enumerate(columns):
        x = _as_double(name)
        aggs += [
            F.count(x).alias(f"n_{i}"),
            F.count_if(x.isNull()).alias(f"null_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"sd_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
        if approx_accuracy is not None:
            aggs.append(F.percentile_approx(x, list(QUARTILES), approx_accuracy).alias(f"q_{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, name in enumerate(columns):
        fields = [
            F.lit(name).alias("column_name"),
            F.col(f"n_{i}").alias("n"),
            F.col(f"null_{i}").alias("n_null"),
            F.col(f"mean_{i}").alias("mean"),
            F.col(f"sd_{i}").alias("stddev"),
            F.col(f"min_{i}").alias("min"),
            F.col(f"max_{i}").alias("max"),
            F.lit(i).alias("position"),
        ]
        if approx_accuracy is not None:
            fields += [F.col(f"q_{i}")[k].alias(label) for k, label in enumerate(_LABELS)]
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def value_counts_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per-value counts and per-column moments of each column, from one scan.

    One rollup over ``(column_name, value)`` gives rows of ``level`` 0 (one
    per distinct value, NULL included, with its count ``cnt``) and of
    ``level`` 1 (one per column, with ``n`` non-NULL values, ``cnt`` rows,
    and the mean, sample deviation, min and max).  Repeated values collapse
    per task before the shuffle.  The rows are range-partitioned by value,
    so each ``block`` holds one contiguous range, and written once to the
    checkpoint folder: every later use must see the same split, and a range
    partitioner recomputed could sample different bounds.
    """
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), _as_double(name).alias("value"))
                    for name in columns
                ]
            )
        )
    )
    rolled = (
        long.groupingSets([["column_name", "value"], ["column_name"]], "column_name", "value")
        .agg(
            F.grouping_id().alias("level"),
            F.count(F.lit(1)).alias("cnt"),
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .where(F.col("level") < 2)
    )
    return materialize(
        rolled.repartitionByRange("column_name", "value").withColumn("block", F.spark_partition_id())
    )


def rank_ranges(counts: DataFrame) -> DataFrame:
    """``counts`` (column_name, value, cnt, block) with ``start`` and ``end``: how many values sort before and up to each.

    Each ``block`` holds one range of values.  A rank is a running count within its block plus the counts of
    the blocks before it, so no column is gathered into one task.
    """
    sizes = counts.groupBy("column_name", "block").agg(F.sum("cnt").alias("block_n"))
    before = Window.partitionBy("column_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column_name", "block", F.coalesce(F.sum("block_n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("column_name", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # The offsets table has one row per (column, range): bounded by the shuffle width.
    ranked = counts.join(F.broadcast(offsets), ["column_name", "block"])
    ranked = ranked.withColumn("end", F.col("offset") + F.sum("cnt").over(within))
    return ranked.withColumn("start", F.col("end") - F.col("cnt"))


def quantiles_from_counts(ranged: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact interpolated percentiles ``(column_name, p, value)`` from ``value_counts_by_range``."""
    present = ranged.where((F.col("level") == 0) & F.col("value").isNotNull())
    ranked = rank_ranges(present)
    totals = present.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    targets = totals.select(
        "column_name",
        F.inline(
            F.array(
                *[F.struct(F.lit(p).alias("p"), (F.lit(p) * (F.col("n") - 1)).alias("pos")) for p in probabilities]
            )
        ),
    )
    wanted = targets.select(
        "column_name",
        "p",
        "pos",
        F.explode(F.array_distinct(F.array(F.floor("pos"), F.ceil("pos")))).alias("rank"),
    )
    # ``wanted`` has at most two rows per (column, probability).
    r, w = ranked.alias("r"), wanted.alias("w")
    hits = r.join(
        F.broadcast(w),
        (F.col("r.column_name") == F.col("w.column_name"))
        & (F.col("w.rank") >= F.col("r.start"))
        & (F.col("w.rank") < F.col("r.end")),
    ).select(F.col("w.column_name").alias("column_name"), "w.p", "w.pos", "w.rank", "r.value")
    low, high = F.min_by("value", "rank"), F.max_by("value", "rank")
    # Equal neighbours need no interpolation, and weights of their own keep an infinite one from turning into NaN.
    share = F.first("pos") - F.min("rank")
    between = F.when(low == high, low).otherwise((1 - share) * low + share * high)
    return hits.groupBy("column_name", "p").agg(between.alias("value"))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Exact interpolated percentiles ``(column_name, p, value)`` of each column.

    The value at ``p`` is found at 0-based position ``p * (n - 1)`` of the
    sorted non-NULL values, interpolating between the two neighbours, as
    Spark's ``percentile`` and DuckDB's ``quantile_cont`` define it.
    """
    return quantiles_from_counts(value_counts_by_range(df, columns), probabilities)


def _moments_from_counts(ranged: DataFrame) -> DataFrame:
    """Per column: count, NULL count, mean, sample deviation, min and max."""
    return ranged.where(F.col("level") == 1).select(
        "column_name",
        "n",
        (F.col("cnt") - F.col("n")).alias("n_null"),
        "mean",
        "stddev",
        "min",
        "max",
    )


def describe_columns(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per column: ``n, n_null, mean, stddev, min, p25, p50, p75, max``.

    Values are read as DOUBLE.  ``stddev`` is the sample deviation, NULL
    below two values.  With ``exact`` everything comes from one scan into
    per-value counts, and the quartiles are interpolated exact percentiles.
    Otherwise one aggregate does it all and the quartiles are column values
    whose rank is within ``n / accuracy`` of the target rank, from one
    mergeable sketch per task.  With no values every statistic is NULL.
    """
    if not columns:
        raise ValueError("describe_columns needs at least one column")
    columns = list(columns)
    out = ["column_name", "n", "n_null", "mean", "stddev", "min", "p25", "p50", "p75", "max"]
    if not exact:
        return _moments(df, columns, accuracy).orderBy("position").select(*out)
    ranged = value_counts_by_range(df, columns)
    quartiles = quantiles_from_counts(ranged).groupBy("column_name").agg(
        *[
            F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(label)
            for p, label in zip(QUARTILES, _LABELS)
        ]
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "position int, column_name string")
    # Every side holds one row per requested column.
    stats = names.join(_moments_from_counts(ranged), "column_name", "left").join(
        quartiles, "column_name", "left"
    )
    return stats.select(
        "position",
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
        *out[3:],
    ).orderBy("position").select(*out)


def histogram(df: DataFrame, column: str, width: float) -> DataFrame:
    """Counts in half-open bins ``[lower, upper)`` of fixed ``width``.

    ``bin`` is ``floor(x / width)``, so negative values fall in negative
    bins.  NULLs and empty bins are absent.
    """
    if not width > 0:
        raise ValueError("bin width must be positive")
    x = _as_double(column)
    binned = df.where(x.isNotNull()).groupBy(F.floor(x / F.lit(float(width))).alias("bin"))
    return (
        binned.agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("bin").cast(T.LongType()).alias("bin"),
            (F.col("bin") * F.lit(float(width))).alias("lower"),
            (F.col("bin") * F.lit(float(width)) + F.lit(float(width))).alias("upper"),
            "n",
        )
        .orderBy("bin")
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL, as one aggregate.

    NULL with fewer than two such rows, a constant side or a NaN or infinite
    value; never NaN and never a division error.  ``correlation_matrix`` computes the same value
    faster for many pairs.
    """
    ratio = F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
    return F.when(~F.isnan(ratio), ratio)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_a, column_b, corr)`` for each unordered pair, in list order, in one scan.

    Each row yields one ``(pair, x, y)`` row per pair where both values are
    present, and a grouped aggregate keeps Welford-style co-moments per
    pair.  Grouping keeps three small aggregates in generated code; one
    aggregate per pair over many pairs falls back to a far slower path.
    Each task folds its rows into one entry per pair before the shuffle.
    A constant side has a co-moment of exactly zero, so its pair is NULL,
    as is a pair with fewer than two rows; never NaN and never an error.
    """
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    if not pairs:
        raise ValueError("correlation_matrix needs at least two columns")
    per_pair = F.array(
        *[
            F.struct(F.lit(i).alias("pair"), _as_double(a).alias("x"), _as_double(b).alias("y"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    long = df.select(F.inline(per_pair)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = long.groupBy("pair").agg(pearson(F.col("x"), F.col("y")).alias("corr"))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string"
    )
    # Both sides hold one row per pair of the given columns.
    return names.join(moments, "pair", "left").orderBy("pair").select("column_a", "column_b", "corr")


def rank_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_a, column_b, corr)``: Spearman's rank correlation of each unordered pair, in list order.

    Each pair is ranked over the rows where both values are present; equal values share the mean of their
    ranks.  Rows are first folded into distinct points with a count, and ranks come from counts of the distinct
    values, by range.  NULL with fewer than two such rows or a constant side.
    """
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    if not pairs:
        raise ValueError("rank_correlation_matrix needs at least two columns")
    per_pair = [F.struct(F.lit(i).alias("pair"), _as_double(a).alias("x"), _as_double(b).alias("y")) for i, (a, b) in enumerate(pairs)]
    present = df.select(F.inline(F.array(*per_pair))).where("x is not null and y is not null")
    points = materialize(present.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("cnt")))
    side = lambda name: F.struct(F.concat(F.lit(name), F.col("pair").cast("string")).alias("column_name"), F.col(name).alias("value"), "cnt")
    sides = points.select(F.inline(F.array(side("x"), side("y")))).groupBy("column_name", "value").agg(F.sum("cnt").alias("cnt"))
    sides = materialize(sides.repartitionByRange("column_name", "value").withColumn("block", F.spark_partition_id()))
    # Ranks average (n + 1) / 2, so half of n is what a value's middle position is measured against.
    ranks = rank_ranges(sides).select("column_name", "value", ((F.col("start") + F.col("end")) / 2).alias("middle"))
    totals = points.groupBy("pair").agg(F.sum("cnt").alias("n"))
    placed = points.join(F.broadcast(totals), "pair")
    for name in ("x", "y"):
        of_side = ranks.where(F.col("column_name").startswith(name)).select(
            F.substring("column_name", 2, 9).cast("int").alias("pair"), F.col("value").alias(name), F.col("middle").alias(f"middle_{name}")
        )
        placed = placed.join(of_side, ["pair", name]).withColumn(f"d{name}", F.col(f"middle_{name}") - F.col("n") / 2)
    moment = lambda a, b: F.sum(F.col("cnt") * F.col(a) * F.col(b))
    corr = F.try_divide(moment("dx", "dy"), F.sqrt(moment("dx", "dx")) * F.sqrt(moment("dy", "dy")))
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string")
    found = placed.groupBy("pair").agg(corr.alias("corr"))
    return names.join(found, "pair", "left").orderBy("pair").select("column_a", "column_b", "corr")


SKETCH_SIZE = 1024


def monthly_profiles(trips: DataFrame, columns: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """One row per pickup month and column, to be stored: counts, total, extremes and a mergeable quantile sketch.

    The rank error of the sketch is about 2 / ``size``, and stays there however many months are merged.
    """
    values = [F.struct(F.lit(name).alias("column_name"), _as_double(name).alias("value")) for name in columns]
    long = trips.select("year", "month", F.inline(F.array(*values)))
    return long.groupBy("year", "month", "column_name").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.sum("value").alias("total"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", F.lit(size)).alias("sketch"),
    )


def profile_spans(profiles: DataFrame, columns: Sequence[str], year: int, first_month: int, last_month: int) -> DataFrame:
    """Statistics of every span of months from ``first_month`` to ``last_month``, from stored ``monthly_profiles`` alone.

    Returns ``(column_name, first_month, last_month, n, n_null, mean, min, max, p25, p50, p75)``, also for spans without trips.
    """
    months = range(first_month, last_month + 1)
    spans = [(name, first, last) for name in columns for first in months for last in months if first <= last]
    spans = profiles.sparkSession.createDataFrame(spans, "column_name string, first_month int, last_month int")
    stored = profiles.where(F.col("year") == year).withColumnRenamed("column_name", "of_column")
    within = (F.col("of_column") == F.col("column_name")) & F.col("month").between(F.col("first_month"), F.col("last_month"))
    # A sketch of no values has no quantiles, so only months with values are merged.
    merged = F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")))
    joined = F.broadcast(spans).join(stored, within).groupBy("column_name", "first_month", "last_month").agg(
        F.sum("n").alias("n"),
        F.sum("n_null").alias("n_null"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        merged.alias("sketch"),
    )
    quartile = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    joined = joined.withColumns({label: quartile(p) for p, label in zip(QUARTILES, _LABELS)}).drop("sketch")
    return spans.join(joined, ["column_name", "first_month", "last_month"], "left").fillna(0, ["n", "n_null"])
