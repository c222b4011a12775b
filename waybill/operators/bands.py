"""Counting values into half-open bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_conditions(value: Column, edges: tuple[float, ...]) -> list[Column]:
    """One condition per band ``[edges[i], edges[i+1])``; the last band is unbounded.

    Values below the first edge, and NULL, fall in no band.
    """
    conds = []
    for i, lo in enumerate(edges):
        cond = value >= F.lit(lo)
        if i + 1 < len(edges):
            cond = cond & (value < F.lit(edges[i + 1]))
        conds.append(cond)
    return conds


def band_counts(value: Column, edges: tuple[float, ...], names: tuple[str, ...]) -> list[Column]:
    """Aggregates counting rows per band; a band with no rows is NULL, not 0."""
    return [F.sum(F.when(c, F.lit(1))).alias(n)
            for c, n in zip(band_conditions(value, edges), names)]


def band_label(value: Column, edges: tuple[float, ...], labels: tuple[str, ...],
               outside: str) -> Column:
    """The label of the band holding ``value``; ``outside`` for NULL or below the first edge."""
    expr = None
    for cond, label in zip(band_conditions(value, edges), labels):
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(outside))
