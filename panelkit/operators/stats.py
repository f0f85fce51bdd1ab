"""Correlation matrices and kernel density estimates as Spark aggregations.

Pearson coefficients come from the built-in co-moment aggregates
(``covar_pop``/``var_pop``), which merge partial results exactly and keep a
constant column at variance 0, so undefined entries are NULL rather than
rounding noise. Spearman is Pearson on average ranks: within groups the ranks
are windows per group; over a whole table they come from counts of values with
a distributed prefix sum, so one heavily repeated value never lands in a single
task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import cut_lineage


def pearson_entries(
    df: DataFrame,
    entries: list[tuple[tuple[str, ...], str, str, str, str]],
    label_names: tuple[str, ...],
    group_cols: list[str],
) -> DataFrame:
    """Pearson coefficients of many column pairs in one aggregation.

    ``entries`` are (labels, name_a, name_b, col_a, col_b): the label values
    and names to output and the columns to correlate. Each distinct column
    and pair is aggregated once, however many entries use it.
    """
    cols = list(dict.fromkeys(c for e in entries for c in (e[3], e[4])))
    index = {c: i for i, c in enumerate(cols)}
    pairs = sorted({tuple(sorted((index[e[3]], index[e[4]]))) for e in entries if e[3] != e[4]})
    aggs = [F.count(F.lit(1)).alias("_n")]
    # Rounding can leave a constant column with a tiny variance; its range is exact.
    aggs += [F.when(F.min(c) < F.max(c), F.var_pop(c)).alias(f"_v{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    moments = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    return _coefficients(moments, entries, label_names, group_cols)


def _coefficients(
    moments: DataFrame,
    entries: list[tuple[tuple[str, ...], str, str, str, str]],
    label_names: tuple[str, ...],
    group_cols: list[str],
) -> DataFrame:
    """One row per entry from the moments: _n rows, _v<i> of column i, _c<i>_<j> of columns i < j.

    Each distinct pair of columns becomes a row with its coefficient; a small
    table with one row per entry then names it, once or several times.
    """
    index = {c: i for i, c in enumerate(dict.fromkeys(c for e in entries for c in (e[3], e[4])))}
    labelled = [
        (*sorted((index[col_a], index[col_b])), *labels, name_a, name_b)
        for labels, name_a, name_b, col_a, col_b in entries
    ]
    texts = [*label_names, "col_a", "col_b"]
    names = moments.sparkSession.createDataFrame(
        labelled, ", ".join(["_i int", "_j int", *(f"{t} string" for t in texts)])
    )
    # One SQL expression: building it column by column would cost a driver
    # round trip per literal.
    pairs = ", ".join(
        f"named_struct('_i', {i}, '_j', {j}, '_c', {f'_v{i}' if i == j else f'_c{i}_{j}'})"
        for i, j in sorted({row[:2] for row in labelled})
    )
    variances = F.array(*(f"_v{i}" for i in range(len(index))))
    rows = moments.select(*group_cols, "_n", variances.alias("_v"), F.expr(f"inline(array({pairs}))"))
    var_i, var_j = F.get("_v", F.col("_i")), F.get("_v", F.col("_j"))
    corr = F.when(F.col("_i") == F.col("_j"), 1.0).otherwise(F.col("_c") / F.sqrt(var_i * var_j))
    defined = (F.col("_n") >= 2) & (var_i > 0) & (var_j > 0)
    return rows.join(F.broadcast(names), ["_i", "_j"]).select(
        *group_cols, *texts, F.when(defined, corr).alias("corr")
    )


def _all_pairs(cols: list[str], names: list[str]) -> list[tuple[tuple[str, ...], str, str, str, str]]:
    named = list(zip(names, cols))
    return [((), name_a, name_b, a, b) for name_a, a in named for name_b, b in named]


def grouped_average_ranks(df: DataFrame, cols: list[str], group_cols: list[str]) -> DataFrame:
    """Adds ``_r_<col>``: the rank of each value within its group, ties sharing their mean rank.

    The tie count is a zero-width RANGE frame over the same ordering as the
    rank, so both share one window operator and all columns share one
    partitioning by group: one shuffle in total.
    """
    out = {}
    for c in cols:
        order = Window.partitionBy(*group_cols).orderBy(c)
        peers = order.rangeBetween(Window.currentRow, Window.currentRow)
        out[f"_r_{c}"] = F.rank().over(order) + (F.count(F.lit(1)).over(peers) - 1) / 2.0
    return df.withColumns(out)


def _centred_ranks(counts: DataFrame, parts: int) -> DataFrame:
    """(i, value, r): how far each value's rank in column i is from the middle one, ties sharing their mean.

    ``counts`` (i, value, n) has one row per distinct value. It is
    range-partitioned by column and value and summed within each partition; the
    partition totals (one row each) give every partition its offset.
    """
    ranged = cut_lineage(
        counts.repartitionByRange(parts, "i", "value").withColumn("part", F.spark_partition_id())
    )
    before = Window.orderBy("i", "value").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("before", F.coalesce(F.sum("n").over(before.partitionBy("part")), F.lit(0)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("part")
        .agg(F.sum("n").alias("total"))
        .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    )
    rows = ranged.where(F.col("i") == 0).agg(F.sum("n").alias("rows"))
    # Every column has the same number of rows, so those of earlier columns are known.
    rank = F.col("offset") + F.col("before") - F.col("i") * F.col("rows") + (F.col("n") + 1) / 2.0
    return (
        local.join(F.broadcast(offsets), "part")
        .crossJoin(F.broadcast(rows))
        .select("i", "value", (rank - (F.col("rows") + 1) / 2.0).alias("r"))
    )


def _rank_correlations(df: DataFrame, cols: list[str], names: list[str]) -> DataFrame:
    """Spearman coefficients of all column pairs over a whole table.

    The rows are only counted, once, by the values of each pair of columns;
    ranks and moments then come from these counts. So a value that many rows
    share is one row here, and the table itself is never joined.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    values = F.array(
        *(
            F.struct(
                F.lit(i).alias("i"),
                F.lit(j).alias("j"),
                F.col(cols[i]).cast("double").alias("a"),
                F.col(cols[j]).cast("double").alias("b"),
            )
            for i, j in pairs
        )
    )
    counts = cut_lineage(
        df.select(F.explode(values).alias("p"))
        .groupBy("p.i", "p.j", "p.a", "p.b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = counts.where(F.col("i") == F.col("j"))
    ranks = cut_lineage(_centred_ranks(own.select("i", F.col("a").alias("value"), "n"), parts))
    ranked = counts.join(ranks.toDF("i", "a", "ra"), ["i", "a"]).join(ranks.toDF("j", "b", "rb"), ["j", "b"])
    product = F.col("n") * F.col("ra") * F.col("rb")

    def at(i: int, j: int):
        return (F.col("i") == i) & (F.col("j") == j)

    moments = ranked.agg(
        F.sum(F.when(at(0, 0), F.col("n"))).alias("_n"),
        *(F.sum(F.when(at(i, j), product)).alias(f"_v{i}" if i == j else f"_c{i}_{j}") for i, j in pairs),
    )
    return _coefficients(moments, _all_pairs(cols, names), (), [])


def correlation_matrix(
    df: DataFrame,
    cols: list[str],
    method: str = "pearson",
    group_cols: list[str] | tuple[str, ...] = (),
    names: list[str] | None = None,
) -> DataFrame:
    """All ordered pairs (col_a, col_b, corr) of ``cols``, per group if given.

    Rows with a NULL in any of ``cols`` are left out. ``corr`` is NULL where
    undefined: fewer than two rows or a constant column (its diagonal too).
    """
    group_cols = list(group_cols)
    names = names or cols
    data = df.select(*group_cols, *cols).dropna(subset=cols)
    if method == "pearson":
        return pearson_entries(data, _all_pairs(cols, names), (), group_cols)
    if method != "spearman":
        raise ValueError(f"unknown method {method}")
    if not group_cols:
        return _rank_correlations(data, cols, names)
    ranked = grouped_average_ranks(data, cols, group_cols)
    return pearson_entries(ranked, _all_pairs([f"_r_{c}" for c in cols], names), (), group_cols)


def kernel_density(
    df: DataFrame,
    col: str,
    group_cols: list[str] | tuple[str, ...] = (),
    points: int = 100,
    bandwidth: float | None = None,
) -> DataFrame:
    """Gaussian kernel density of ``col`` per group on an evenly spaced grid.

    Bandwidth h = 1.06 * population stddev * n^(-1/5); grid point i is
    min + i * (max - min) / points for i = 0..points-1. Each distinct
    value is evaluated once per grid point and weighs as often as it occurs, so
    the work follows the distinct values, not the rows. Constant or empty samples give no rows.
    ``bandwidth`` fixes h instead of the rule above. Returns (group..., i,
    point, density).
    """
    group_cols = list(group_cols)
    sample = df.select(*group_cols, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("_cnt"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
        F.stddev_pop("_x").alias("_sd"),
    ]
    stats = (sample.groupBy(*group_cols).agg(*aggs) if group_cols else sample.agg(*aggs)).where(
        F.col("_hi") > F.col("_lo")
    )
    rule = F.lit(1.06) * F.col("_sd") * F.pow(F.col("_cnt"), F.lit(-0.2))
    stats = stats.withColumn("_h", F.lit(float(bandwidth)) if bandwidth is not None else rule)
    values = sample.groupBy(*group_cols, "_x").agg(F.count(F.lit(1)).alias("_times"))
    joined = values.join(stats, group_cols) if group_cols else values.crossJoin(F.broadcast(stats))
    grid = joined.select(
        *group_cols, "_x", "_times", "_lo", "_hi", "_h", "_cnt",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"),
    ).withColumn("point", F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / points)
    z = (F.col("point") - F.col("_x")) / F.col("_h")
    kernel = F.exp(-0.5 * z * z) / (F.lit(math.sqrt(2 * math.pi)) * F.col("_h"))
    return (
        grid.groupBy(*group_cols, "i", "point")
        .agg((F.sum(F.col("_times") * kernel) / F.first("_cnt")).alias("density"))
        .select(*group_cols, F.col("i").cast("int").alias("i"), "point", "density")
    )
