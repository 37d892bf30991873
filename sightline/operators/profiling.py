"""Profiling of arbitrary tables: shape, summaries, distributions and relations.

Every profile is an aggregation that Spark partially pre-aggregates per task.
Wide profiles unpivot the measured columns into ``(column, value)`` rows so
that one grouped aggregation serves all columns.  Only single-row statistics
(a minimum, a median, a bandwidth) are ever brought to the driver, to be used
as literals in the next step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sightline.functions.text import round_half_up
from sightline.operators.cleaning import null_counts, null_summary  # re-exported profiles
from sightline.operators.dimensions import small_side
from sightline.session import settle, ship_package

__all__ = [
    "approx_distinct_counts", "approx_quartiles", "auto_bins", "box_stats", "density_by_group",
    "exact_quantiles", "column_skewness", "correlation_matrix",
    "counts_by_label", "crosstab", "density", "describe_categorical", "describe_numeric",
    "distinct_counts", "distinct_values", "duplicate_count", "faceted_means", "group_means", "head_tail",
    "histogram", "impute_median", "null_counts", "null_summary", "one_hot", "pair_density",
    "ranked_group_counts", "select_by_type", "table_info", "top_categories", "value_counts",
]

#: Largest table of box-plot statistics sent to every task: about 100,000 groups.
MOST_STATS_BYTES = 8 * 1024 * 1024


def _stack(pairs: Sequence[tuple[str, Column]], name: str = "s") -> Column:
    """explode(array(struct(column name, value))) for a list of (name, expression)."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias("column"), c.alias("value")) for n, c in pairs])).alias(name)


def _numeric(df: DataFrame, cols=None) -> list[str]:
    if cols:
        return list(cols)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _text(df: DataFrame, cols=None) -> list[str]:
    if cols:
        return list(cols)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long_form(df: DataFrame, cols: Sequence[str], cast: str, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, value) rows, one per input cell of the given columns; NaN becomes null."""
    def val(c):
        v = F.col(c).cast(cast)
        if cast == "double":
            v = F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)
        return v
    return (df.select(*keys, _stack([(c, val(c)) for c in cols]))
            .select(*keys, "s.column", "s.value"))


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    value: str = "value") -> DataFrame:
    """Exact quantiles by linear interpolation at rank (n-1)p, per group of ``keys``.

    Values are counted per distinct value (partially aggregated per task) and
    dealt out in ranges, so that many tasks share a column however long it is.
    The totals of the ranges tell in which of them a wanted rank lies, and only
    those are put in order.  Returns ``keys``, ``n`` and one column ``q0, q1, ...``
    per probability; groups without values have no row.
    """
    v = F.col(value)
    counts = long.where(v.isNotNull()).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    # The ranges are written down, since they are read twice and must not change in between.
    ranges = settle(counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()), "quantiles")
    totals = ranges.groupBy(*keys, "_part").agg(F.sum("_c").alias("_s"))
    totals = totals.withColumn("_end", F.sum("_s").over(Window.partitionBy(*keys).orderBy("_part"))).withColumn("_n", F.sum("_s").over(Window.partitionBy(*keys)))
    start = F.col("_end") - F.col("_s")
    inside = [(start <= rank) & (rank < F.col("_end")) for p in probs for rank in (F.floor((F.col("_n") - 1).cast("double") * float(p)), F.ceil((F.col("_n") - 1).cast("double") * float(p)))]
    wanted = totals.where(reduce(lambda x, y: x | y, inside)).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_at"), start.alias("_start"), "_n")
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)], F.col("_part") == F.col("_at"))
    w = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.join(wanted, same).withColumn("_hi", F.col("_start") + F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo_k, hi_k = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_lo") <= lo_k) & (lo_k < F.col("_hi"))
        at_hi = (F.col("_lo") <= hi_k) & (hi_k < F.col("_hi"))
        ranked = ranked.withColumn(f"_f{i}", pos - lo_k)
        aggs += [F.max(F.when(at_lo, F.col("_v"))).alias(f"_a{i}"), F.max(F.when(at_hi, F.col("_v"))).alias(f"_b{i}"),
                 F.first(f"_f{i}").alias(f"_w{i}")]
    g = ranked.groupBy(*keys).agg(*aggs)
    outs = [(F.col(f"_a{i}") + (F.col(f"_b{i}") - F.col(f"_a{i}")) * F.col(f"_w{i}")).alias(f"q{i}")
            for i in range(len(probs))]
    return g.select(*keys, F.col("n").cast("long"), *outs)


def table_info(df: DataFrame) -> DataFrame:
    """Per column: its type name, non-null count, and the table's row and column counts."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("long").alias("non_null"))
        for i, f in enumerate(fields)])).alias("s")
    return agg.select("n_rows", rows).select(
        "s.column", "s.data_type", "s.non_null", F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"))


def describe_numeric(df: DataFrame, cols=None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    Quartiles are exact (linear interpolation at position (n-1)p), computed
    with :func:`exact_quantiles`; moments come from one grouped aggregation.
    """
    cols = _numeric(df, cols)
    long = _long_form(df, cols, "double")
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, ["column"], [0.25, 0.5, 0.75]).drop("n")
    # A column with no value has no quantile row, and an empty table no moments either.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(moments, "column", "left").join(q, "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"))


def describe_categorical(df: DataFrame, cols=None) -> DataFrame:
    """Count, distinct count, commonest value (ties: smallest in binary order) and its frequency."""
    cols = _text(df, cols)
    # Nulls are counted too, so that a column without any value keeps its row.
    counts = _long_form(df, cols, "string").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    found = counts.groupBy("column").agg(F.sum(F.when(known, F.col("n"))).alias("count"), F.count("value").alias("unique"), best.alias("b"))
    # An empty table has no counts, but its columns are described too.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(found, "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
                    F.col("b.v").alias("top"), (-F.col("b.neg")).cast("long").alias("freq")))


def distinct_counts(df: DataFrame, cols=None) -> DataFrame:
    """Exact distinct non-null values per column."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_distinct(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    return (agg.select(_stack([(c, F.col(f"c{i}").cast("long")) for i, c in enumerate(cols)]))
            .select("s.column", F.col("s.value").alias("distinct")))


def approx_distinct_counts(df: DataFrame, cols=None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (relative error ``rsd``)."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"c{i}") for i, c in enumerate(cols)])
    return (agg.select(_stack([(c, F.col(f"c{i}").cast("double")) for i, c in enumerate(cols)]))
            .select("s.column", F.col("s.value").alias("approx_distinct")))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column (null once, if present)."""
    return df.select(col).distinct()


def value_counts(df: DataFrame, cols=None) -> DataFrame:
    """Count and share of each non-null value of each column; shares of a column sum to 1."""
    cols = _text(df, cols)
    counts = (_long_form(df, cols, "string").where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))
    # Column totals are one row per column (bounded by the schema), joined back by broadcast;
    # a window by column would put every distinct value of a column in one task.
    totals = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(totals), "column").select(
        "column", "value", F.col("count").cast("long"), (F.col("count") / F.col("_total")).alias("share"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and rows repeating an earlier row."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (groups.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.col("distinct_rows").cast("long"),
                    (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicates")))


def column_skewness(df: DataFrame, cols=None) -> DataFrame:
    """Bias-corrected sample skewness: ``sqrt(n(n-1)) / (n-2) * m3 / m2^1.5``; null when n < 3 or m2 = 0.

    Spark's ``skewness`` is the uncorrected ``m3 / m2^1.5`` computed with a
    numerically stable moment update; the correction factor is applied after.
    """
    cols = _numeric(df, cols)
    long = _long_form(df, cols, "double")
    g = long.groupBy("column").agg(F.count("value").alias("n"), F.skewness("value").alias("g1"),
                                   F.var_pop("value").alias("m2"))
    n = F.col("n").cast("double")
    corr = F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when((F.col("n") >= 3) & (F.col("m2") > 0), F.col("g1") * corr)
    return g.select("column", F.col("n").cast("long"), skew.alias("skew"))


def _quartile_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    q = exact_quantiles(long, keys, [0.25, 0.5, 0.75])
    means = long.where(F.col("value").isNotNull()).groupBy(*keys).agg(F.avg("value").alias("mean"))
    cond = [q[k].eqNullSafe(means[k]) for k in keys]
    joined = q.join(means, cond).select(*[q[k] for k in keys], "q0", "q1", "q2", "mean")
    return (joined.select(*keys, F.col("q0").alias("q1"), F.col("q1").alias("median"),
                          F.col("q2").alias("q3"), "mean")
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr"))
        .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr")))


def box_stats(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Box-plot figures per (group, column): quartiles, IQR fences, whiskers, mean and outlier count.

    Two passes: exact quartiles per group, then a null-safe join back to the
    values for whiskers and outliers.  The statistics have one row per (group,
    column) and are written down first, so that they, and never the values, are
    what the join sends to every task.
    """
    long = _long_form(df, cols, "double", keys=[group]).where(F.col("value").isNotNull())
    stats = settle(_quartile_stats(long, [group, "column"]), "box-stats")
    s = small_side(stats, MOST_STATS_BYTES).alias("s")
    v = long.alias("v")
    cond = (F.col(f"v.{group}").eqNullSafe(F.col(f"s.{group}"))) & (F.col("v.column") == F.col("s.column"))
    value, low, high = F.col("v.value"), F.col("s.lower_fence"), F.col("s.upper_fence")
    figures = ["q1", "median", "q3", "iqr", "lower_fence", "upper_fence"]
    found = v.join(s, cond).groupBy(F.col(f"s.{group}").alias(group), F.col("s.column").alias("column")).agg(
        *[F.first(f"s.{c}").alias(c) for c in figures],
        F.min(F.when(value >= low, value)).alias("whisker_low"),
        F.max(F.when(value <= high, value)).alias("whisker_high"),
        F.first("s.mean").alias("mean"),
        F.count_if((value < low) | (value > high)).cast("long").alias("outliers"))
    return found.select(group, "column", *figures, "whisker_low", "whisker_high", "mean", "outliers")


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna sketch, rank error about n / accuracy) and exact count."""
    long = _long_form(df, cols, "double")
    return (long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
        .select("column", F.col("n").cast("long"), F.col("q")[0].alias("q1"),
                F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin index 0..bins-1 of x on [lo, hi] cut into equal widths; hi falls in the last bin.

    ``floor((x - lo) * bins / (hi - lo))`` multiplies before dividing, so
    integer data lands exactly on its bin edge.  A single-valued range puts
    everything in bin 0.
    """
    raw = F.floor((x - lo) * F.lit(float(bins)) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")


def auto_bins(df: DataFrame, col: str) -> int:
    """Bin count for a column: the larger of Sturges' and Freedman-Diaconis' counts (numpy's 'auto').

    One aggregate (count, range, exact quartiles) is fetched; the count is a number, not data.
    """
    st = (df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
          .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
               F.percentile("x", F.array(F.lit(0.25), F.lit(0.75))).alias("q")).first())
    n = st["n"]
    if not n or st["hi"] == st["lo"]:
        return 1
    sturges = math.ceil(math.log2(n)) + 1
    iqr = st["q"][1] - st["q"][0]
    if iqr <= 0:
        return sturges
    fd = math.ceil((st["hi"] - st["lo"]) / (2.0 * iqr * n ** (-1.0 / 3.0)))
    return max(sturges, fd)


def histogram(df: DataFrame, cols: Sequence[str], bins: int | None = 10) -> DataFrame:
    """Equal-width histogram per column, every bin listed (empty bins with count 0).

    ``bins=None`` picks the count per column with :func:`auto_bins`.
    """
    if bins is None:
        parts = [histogram(df, [c], auto_bins(df, c)) for c in cols]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    long = _long_form(df, cols, "double").where(F.col("value").isNotNull())
    rng = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row a column: sent to every task, so that no value moves.
    counts = (long.join(F.broadcast(rng), "column")
              .withColumn("bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = (rng.select("column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .select("column", "bin", (F.col("lo") + F.col("bin") * w).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_end")))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"), "bin_start", "bin_end",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def _kernel_sums(batches, key: str, points: int):
    """Per batch and group: the kernels of all its values, summed at each grid point."""
    for batch in batches:
        for name, own in batch.groupby(key, dropna=False, sort=False):
            first = own.iloc[0]
            grid, total = first["_lo"] + np.arange(points) * first["_step"], np.zeros(points)
            x, weight = own["_x"].to_numpy(), own["_w"].to_numpy()
            for i in range(0, len(x), 4096):
                total += weight[i:i + 4096] @ np.exp(-(grid - x[i:i + 4096, None]) ** 2 / (2 * first["_h"] ** 2))
            yield pd.DataFrame({key: [None if pd.isna(name) else name] * points, "grid_index": np.arange(points, dtype=np.int32), "x": grid, "part": total * first["_norm"]})


def density_by_group(df: DataFrame, group: str | None, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid of ``points`` from the group's min to max.

    Bandwidth ``h = s * n^(-1/5)`` per group.  Values are counted per (group,
    distinct value), each group's statistics (one row per group) are joined
    back, and tasks add up the kernels of whole batches: only one sum per group
    and grid point leaves a batch.  Groups with fewer than two distinct values
    (no spread) give no rows.
    """
    # Without a group, every value belongs to one constant group whose statistics are a single
    # row, joined by broadcast (a one-row side: no shuffle of the values).
    keys = [group] if group else ["_all"]
    x = F.col(col).cast("double")
    base = df if group else df.withColumn("_all", F.lit(0))
    vals = base.select(*keys, x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    st = (vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                                  F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
          .where(F.col("_s") > 0)
          .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
          .withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(max(points - 1, 1))))
          .withColumn("_norm", F.lit(1.0) / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi)))))
    weights = vals.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_w"))
    k = keys[0]
    w, t = weights.alias("w"), (st if group else F.broadcast(st)).alias("t")
    joined = w.join(t, F.col(f"w.{k}").eqNullSafe(F.col(f"t.{k}"))).select(
        F.col(f"w.{k}").alias(k), "_x", "_w", "_h", "_lo", "_step", "_norm")
    ship_package(df.sparkSession)
    kind = joined.schema[k].dataType
    sums = joined.mapInPandas(lambda batches: _kernel_sums(batches, k, points), T.StructType(
        [T.StructField(k, kind), *T.StructType.fromDDL("grid_index int, x double, part double").fields]))
    found = sums.groupBy(*keys, "grid_index").agg(F.first("x").alias("x"), F.sum("part").alias("density"))
    return found.select(*([group] if group else []), "grid_index", "x", "density")


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of one column on an even grid of ``points`` from min to max."""
    return density_by_group(df, None, col, points)


def _merged(one: tuple, two: tuple) -> tuple:
    """Count, means and centred sums (xx, yy, xy) of two sets of pairs taken together."""
    (n, x, y, xx, yy, xy), (m, u, v, uu, vv, uv) = one, two
    dx, dy, part = u - x, v - y, m / (n + m)
    return n + m, x + dx * part, y + dy * part, xx + uu + dx * dx * n * part, yy + vv + dy * dy * n * part, xy + uv + dx * dy * n * part


def _pair_sums(cols: Sequence[str]):
    """Per task and column pair: count, means and centred sums over rows where both are non-null."""
    def run(batches):
        found = {}
        for batch in batches:
            known = [np.asarray(c.is_valid()) for c in batch.columns]
            values = [c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns]
            for i in range(len(cols)):
                for j in range(i, len(cols)):
                    both = known[i] & known[j]
                    x, y = values[i][both], values[j][both]
                    if not len(x):
                        continue
                    # Taken from the first value, so that a constant column has no spread at all.
                    dx, dy = x - x[0], y - y[0]
                    mx, my = dx.mean(), dy.mean()
                    dx, dy = dx - mx, dy - my
                    own = (len(x), x[0] + mx, y[0] + my, dx @ dx, dy @ dy, dx @ dy)
                    found[i, j] = _merged(found[i, j], own) if (i, j) in found else own
        rows = [(cols[i], cols[j], *map(float, sums)) for (i, j), sums in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=PAIR_SUMS)
    return run


PAIR_SUMS = ["a", "b", "n", "mx", "my", "xx", "yy", "xy"]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are non-null.

    Each task sums up its rows in whole Arrow batches and hands on one row per
    unordered pair (count, means, centred squares and products); only those
    rows are shuffled and merged.  A constant column or fewer than two rows
    gives null instead of an error.  Every ordered pair is listed, mirrored
    from its unordered statistics.
    """
    cols = list(cols)
    ship_package(df.sparkSession)
    parts = df.select([F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)]).mapInArrow(
        _pair_sums(cols), "a string, b string, n double, mx double, my double, xx double, yy double, xy double")
    # Means are merged as distances from one task's mean, which keeps large values exact.
    pair = Window.partitionBy("a", "b")
    parts = parts.withColumns({"dx": F.col("mx") - F.min("mx").over(pair), "dy": F.col("my") - F.min("my").over(pair)})
    total = lambda x, y, own: F.sum(F.col(own) + F.col("n") * F.col(x) * F.col(y)) - F.sum(F.col("n") * F.col(x)) * F.sum(F.col("n") * F.col(y)) / F.sum("n")
    stats = parts.groupBy("a", "b").agg(total("dx", "dy", "xy").alias("sxy"), total("dx", "dx", "xx").alias("sxx"), total("dy", "dy", "yy").alias("syy"))
    den = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(den > 0, F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("sxy") / den))
    both = stats.select(F.explode(F.array_distinct(F.array(
        F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b"), r.alias("corr")),
        F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b"), r.alias("corr"))))).alias("m")).select("m.*")
    grid = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols], "col_a string, col_b string")
    return grid.join(F.broadcast(both), ["col_a", "col_b"], "left").select("col_a", "col_b", "corr")


def group_means(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each measure per group (null group is its own group)."""
    return df.groupBy(group).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def crosstab(df: DataFrame, a: str, b: str, pivot: bool = False) -> DataFrame:
    """Counts per (a, b) pair, rows with a null in either excluded; ``pivot`` gives one column per b value."""
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    if pivot:
        return rows.groupBy(a).pivot(b).agg(F.count(F.lit(1))).na.fill(0)
    return rows.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))


def faceted_means(df: DataFrame, keys: Sequence[str], measure: str, z: float = 1.96) -> DataFrame:
    """Mean of a measure per key combination with a normal interval ``mean +/- z s / sqrt(n)``."""
    cond = F.lit(True)
    for c in [*keys, measure]:
        cond = cond & F.col(c).isNotNull()
    g = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                          F.avg(F.col(measure).cast("double")).alias("mean"),
                                          F.stddev_samp(F.col(measure).cast("double")).alias("s"))
    half = F.lit(z) * F.col("s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return g.select(*keys, F.col("n").cast("long"), "mean",
                    F.when(ok, F.col("mean") - half).alias("ci_low"),
                    F.when(ok, F.col("mean") + half).alias("ci_high"))


def pair_density(df: DataFrame, group: str, x: str, y: str, bins: int = 10,
                 x_name: str | None = None, y_name: str | None = None) -> DataFrame:
    """Joint counts of two measures on a bins x bins grid (edges from all groups), per group."""
    x_name = x_name or f"{x.lower()}_bin"
    y_name = y_name or f"{y.lower()}_bin"
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    st = rows.agg(F.min(F.col(x).cast("double")).alias("xlo"), F.max(F.col(x).cast("double")).alias("xhi"),
                  F.min(F.col(y).cast("double")).alias("ylo"), F.max(F.col(y).cast("double")).alias("yhi")).first()
    if st["xlo"] is None:
        return df.sparkSession.createDataFrame(
            [], f"{group} string, {x_name} int, {y_name} int, count bigint")
    xb = equal_width_bin(F.col(x).cast("double"), F.lit(st["xlo"]), F.lit(st["xhi"]), bins)
    yb = equal_width_bin(F.col(y).cast("double"), F.lit(st["ylo"]), F.lit(st["yhi"]), bins)
    return (rows.groupBy(F.col(group), xb.alias(x_name), yb.alias(y_name))
            .agg(F.count(F.lit(1)).cast("long").alias("count")))


def impute_median(df: DataFrame, numeric: Sequence[str], text: Sequence[str],
                  fill_text: str = "Unknown") -> DataFrame:
    """Nulls in numeric columns become the column median (as double); nulls in text columns a constant.

    The medians are one number per column, fetched once and used as literals.
    """
    long = _long_form(df, list(numeric), "double")
    med = {r["column"]: r["q0"] for r in exact_quantiles(long, ["column"], [0.5]).collect()}
    repl = {c: F.coalesce(F.col(c).cast("double"), F.lit(med.get(c)).cast("double")) for c in numeric}
    repl.update({c: F.coalesce(F.col(c), F.lit(fill_text)) for c in text})
    return df.withColumns(repl)


def one_hot(df: DataFrame, cols: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Replace categoricals by ``<column>_<value>`` indicators, dropping the first sorted level.

    The levels are the result's columns, so the distinct non-null values of each column are read once.
    Column names differ by more than case: a later level whose name is taken gets a numbered suffix.
    A null value gives all indicators false.
    """
    keep = [c for c in df.columns if c not in cols]
    taken, indicators = {c.lower() for c in keep}, []
    for c in cols:
        levels = sorted(r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect())
        for value in levels[1:] if drop_first else levels:
            name, k = f"{c}_{value}", 2
            while name.lower() in taken:
                name, k = f"{c}_{value}_{k}", k + 1
            taken.add(name.lower())
            indicators.append(F.coalesce(F.col(c) == F.lit(value), F.lit(False)).alias(name))
    return df.select(*keep, *indicators)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the non-text columns (``numeric``) or the text columns (``text``), in table order."""
    if kind == "text":
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        names = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    return df.select(*names)


def ranked_group_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts per (a, b), ranked 1.. by count descending, then a and b ascending; null keys excluded.

    The ranking window runs over the aggregated key pairs, never over rows.
    """
    counts = (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
              .groupBy(a, b).agg(F.count(F.lit(1)).alias("count")))
    w = Window.orderBy(F.col("count").desc(), F.col(a).asc(), F.col(b).asc())
    return counts.select(a, b, F.col("count").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def top_categories(df: DataFrame, col: str, n: int = 5) -> DataFrame:
    """The n commonest non-null values (ties: smaller value), by value, with % of all rows (1 place)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(col).asc()).limit(n)  # per-task top n, then merged
    # The denominator counts every row (nulls too): a one-row total joined by broadcast on a constant key.
    total = df.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(0))
    return (top.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
            .select(col, F.col("count").cast("long"),
                    round_half_up(F.lit(100.0) * F.col("count") / F.col("total"), 1).alias("pct"))
            .orderBy(col))


def counts_by_label(df: DataFrame, col: str) -> DataFrame:
    """Non-null value counts sorted by value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(col))


def head_tail(df: DataFrame, key: str, cols: Sequence[str], n: int = 5) -> DataFrame:
    """First and last n rows by a key, tagged head or tail; a row in both is head.

    Each side is a top-n sort (per-task top n, then a merge), never a full sort.
    """
    head = df.orderBy(F.col(key).asc()).limit(n).select(F.lit("head").alias("which"), *cols)
    tail = df.orderBy(F.col(key).desc()).limit(n).select(F.lit("tail").alias("which"), *cols)
    tail = tail.join(head.select(key), key, "left_anti").select("which", *cols)
    return head.unionByName(tail)
