"""Out-of-fold target encoding: group means exclude each row's own label to prevent target leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join
from shelfwork.sources.workspace import materialize

NUM_FOLDS = 20


def add_out_of_fold_means(
    df: DataFrame,
    id_columns: Sequence[str],
    target: str,
    features: Sequence[str],
    prior_weight: float,
) -> DataFrame:
    """Add the target's `overall_mean` and, for each feature, its mean by feature value as `<feature>_mean`.

    Rows are assigned to folds by hashing `id_columns`, and each row's means use only the other folds. Group
    means are smoothed towards the overall mean with `prior_weight` pseudo-observations. Null targets are
    treated as unlabelled. Sums use decimals, so results do not depend on partitioning.
    """
    with_folds = materialize(
        df.withColumn("fold", F.pmod(F.xxhash64(*id_columns), F.lit(NUM_FOLDS)))
    )
    overall_means = _out_of_fold_stats(with_folds, target, []).select(
        "fold", F.try_divide("sum", "count").alias("overall_mean")
    )
    encoded = with_folds.join(F.broadcast(overall_means), "fold")
    for feature in features:
        # Wrap the value in a struct to make the join key null-safe, so nulls form their own group.
        group = F.struct(feature).alias("group")
        group_stats = _out_of_fold_stats(
            with_folds.select("fold", target, group), target, ["group"]
        )
        smoothed_mean = (F.col("sum") + prior_weight * F.col("overall_mean")) / (
            F.col("count") + prior_weight
        )
        joined = lookup_join(encoded.select("*", group), group_stats, ["group", "fold"])
        encoded = joined.select(
            *encoded.columns, smoothed_mean.alias(f"{feature}_mean")
        )
    return encoded.drop("fold")


def _out_of_fold_stats(df: DataFrame, target: str, keys: Sequence[str]) -> DataFrame:
    """Compute out-of-fold label sums and counts per group. Each group aggregates to at most `NUM_FOLDS` rows."""
    label = F.col(target).cast("decimal(18,9)")
    fold_stats = df.groupBy(*keys, "fold").agg(
        F.zeroifnull(F.sum(label)).alias("sum"), F.count(label).alias("count")
    )
    window = Window.partitionBy(*keys)
    return fold_stats.withColumns(
        {
            name: (F.sum(name).over(window) - F.col(name)).cast("double")
            for name in ("sum", "count")
        }
    )
