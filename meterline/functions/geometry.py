"""Planar point-in-ring tests as Spark higher-order expressions.

A ring is ``array<array<double>>`` of [lon, lat] vertices, closed or not.
Both tests walk the edges (i, i + 1 mod n) with ``aggregate`` / ``exists``, so
they run inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.size(ring) - 1)


def _vertex(ring: Column, i: Column):
    v = F.get(ring, i)
    return F.get(v, 0), F.get(v, 1)


def _next(ring: Column, i: Column) -> Column:
    return F.pmod(i + 1, F.size(ring))


def ring_contains(ring: Column, x: Column, y: Column) -> Column:
    """Crossing-number test: true when (x, y) is inside the ring (edges not decided)."""

    def crossing(i: Column) -> Column:
        xi, yi = _vertex(ring, i)
        xj, yj = _vertex(ring, _next(ring, i))
        straddles = (yi > y) != (yj > y)
        return straddles & (x < (xj - xi) * (y - yi) / (yj - yi) + xi)

    return F.aggregate(_edges(ring), F.lit(False), lambda acc, i: acc != crossing(i))


def on_ring_edge(ring: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies exactly on one of the ring's edges (vertices included)."""

    def on_segment(i: Column) -> Column:
        xi, yi = _vertex(ring, i)
        xj, yj = _vertex(ring, _next(ring, i))
        collinear = (xj - xi) * (y - yi) - (yj - yi) * (x - xi) == 0
        within = (x >= F.least(xi, xj)) & (x <= F.greatest(xi, xj)) & (y >= F.least(yi, yj)) & (
            y <= F.greatest(yi, yj)
        )
        return collinear & within

    return F.exists(_edges(ring), on_segment)


def strictly_inside(outer: Column, holes: Column, all_rings: Column, x: Column, y: Column) -> Column:
    """Inside ``outer``, outside every hole, and on no edge of ``all_rings``."""
    in_outer = ring_contains(outer, x, y)
    in_hole = F.exists(holes, lambda h: ring_contains(h, x, y))
    on_edge = F.exists(all_rings, lambda r: on_ring_edge(r, x, y))
    return in_outer & ~in_hole & ~on_edge
