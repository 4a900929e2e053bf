"""Build duplicate clusters from exact matches and edges, labeling each with its minimum id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from streamlens.operators.graph import connected_components
from streamlens.operators.lookups import lookup_join
from streamlens.storage import materialize


def find_exact_duplicates(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Map each duplicate's id (``key``) to the minimum id (``original``) with the same hash."""
    groups = df.groupBy(*hash_cols).agg(
        F.min("id").alias("original"), count("*").alias("size")
    )
    originals = materialize(groups.filter("size > 1").drop("size"))
    exact_duplicates = lookup_join(
        df.select("id", *hash_cols), originals, hash_cols
    ).filter("id != original")
    return materialize(exact_duplicates.select(col("id").alias("key"), "original"))


def duplicates(edges: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Return ``key`` and ``component`` for every row except the minimum id in each cluster.

    ``edges`` connects originals through its ``src`` and ``dst`` columns, and ``exact_duplicates``
    is the output of :func:`find_exact_duplicates`.
    """
    components = connected_components(edges).toDF("original", "component")
    labeled_duplicates = lookup_join(exact_duplicates, components, ["original"], "left")
    component = coalesce("component", "original").alias("component")
    return materialize(labeled_duplicates.select("key", component).union(components))
