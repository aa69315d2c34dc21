"""Running column computations as a sequence of projection stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def apply_stages(df: DataFrame, *stage_lists: list[list[Column]]) -> DataFrame:
    """Run several stage lists side by side: stage i of every list is one projection.

    A stage may only refer to columns made by earlier stages. Helper columns
    (names starting with ``__``) are dropped at the end.
    """
    depth = max(len(stages) for stages in stage_lists)
    for i in range(depth):
        cols = [c for stages in stage_lists if i < len(stages) for c in stages[i]]
        df = df.select("*", *cols)
    return df.drop(*[c for c in df.columns if c.startswith("__")])
