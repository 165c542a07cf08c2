"""Planar geometry operations on WKB footprints, implemented as Arrow UDFs vectorised over all edges in a batch.

Joins select candidates by bounding box; these functions run the exact checks on the remaining rows.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from swathbook.functions.boxes import EDGES
from swathbook.functions.wkb import decode

_PAIR_BATCH_SIZE = 500_000

# Scanline n is y + SCANLINE_SLOPE * x = n * SCANLINE_SPACING. Both constants derive from the golden ratio to avoid
# aliasing with regular grids.
# Even for footprints smaller than the spacing, five standard errors of an area A are less than 0.05 A + 0.5.
SCANLINE_SLOPE = 0.6180339887498949
SCANLINE_SPACING = SCANLINE_SLOPE / 5
# Lengths are integer multiples of this unit (in degrees), so their sums do not depend on row order.
INTERVAL_UNIT = 2.0**-20
INTERVAL_SCHEMA = "layer long, line long, west long, east long"
_LINES, _LINE_UNITS = 2**12, 2**29

_MEASURES_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in (*EDGES, "area")]
)

# Pickle the UDFs and their helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Edges(NamedTuple):
    """All edges in a batch: endpoints as (2, n) arrays, plus ascending row, part and ring indices."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    part: np.ndarray
    ring: np.ndarray


def _extract_edges(geometries: pa.Array) -> _Edges:
    """Build an edge to each vertex from its predecessor in the ring. A single point gets a zero-length edge."""
    _, part_row, ring_part, ring_sizes, points = decode(geometries)
    ring_part = ring_part[ring_sizes > 0]
    ring_sizes = ring_sizes[ring_sizes > 0]
    prev_idx = np.arange(ring_sizes.sum()) - 1
    prev_idx[np.cumsum(ring_sizes) - ring_sizes] += ring_sizes
    ring = np.repeat(np.arange(len(ring_sizes)), ring_sizes)
    return _Edges(
        points[:, prev_idx],
        points,
        part_row[ring_part][ring],
        np.cumsum(_run_start_indices(ring_part))[ring],
        ring,
    )


def _run_start_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value in an ascending array."""
    return np.diff(sorted_values, prepend=-1) > 0


def _iter_row_edge_pairs(
    rows: np.ndarray, edges: _Edges
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index into ``rows`` with the index of every edge of that row, in chunks of bounded size."""
    edge_ends = np.searchsorted(edges.row, rows, "right")
    pair_ends = np.cumsum(edge_ends - np.searchsorted(edges.row, rows))
    num_pairs = pair_ends[-1] if len(pair_ends) else 0
    for offset in range(0, num_pairs, _PAIR_BATCH_SIZE):
        pair_idx = np.arange(offset, min(offset + _PAIR_BATCH_SIZE, num_pairs))
        row_idx = np.searchsorted(pair_ends, pair_idx, "right")
        yield row_idx, edge_ends[row_idx] - (pair_ends[row_idx] - pair_idx)


def _crossing_longitude(
    start: np.ndarray, end: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the longitude at which each edge crosses latitude ``y``, or NaN if it does not."""
    dy = np.where((start[1] > y) != (end[1] > y), end[1] - start[1], np.nan)
    return start[0] + (y - start[1]) * (end[0] - start[0]) / dy


def _rows_with_part_inside(inner: _Edges, outer: _Edges) -> np.ndarray:
    """Return the rows where an ``inner`` part's first vertex is inside an ``outer`` part, by even-odd ray casting."""
    is_part_start = _run_start_indices(inner.part)
    (x, y), rows, key_stride = (
        inner.end[:, is_part_start],
        inner.row[is_part_start],
        len(outer.part) + 1,
    )
    crossing_keys = [np.empty(0, int)]
    for point, edge in _iter_row_edge_pairs(rows, outer):
        crosses_ray = (
            _crossing_longitude(outer.start[:, edge], outer.end[:, edge], y[point])
            > x[point]
        )
        crossing_keys.append((point * key_stride + outer.part[edge])[crosses_ray])
    point_part_keys, counts = np.unique(
        np.concatenate(crossing_keys), return_counts=True
    )
    return rows[point_part_keys[counts % 2 == 1] // key_stride]


def _segments_intersect(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    def orient(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sign(
            (end[0] - start[0]) * (point[1] - start[1])
            - (end[1] - start[1]) * (point[0] - start[0])
        )

    overlaps = np.maximum(np.minimum(a, b), np.minimum(c, d)) <= np.minimum(
        np.maximum(a, b), np.maximum(c, d)
    )
    return (
        overlaps.all(axis=0)
        & (orient(a, b, c) * orient(a, b, d) <= 0)
        & (orient(c, d, a) * orient(c, d, b) <= 0)
    )


def _shapes_intersect(left: _Edges, right: _Edges, num_rows: int) -> pa.Array:
    """Test each pair of geometries for intersection: check containment first, then boundary intersection."""
    intersects = np.zeros(num_rows, bool)
    intersects[_rows_with_part_inside(left, right)] = True
    intersects[_rows_with_part_inside(right, left)] = True
    remaining_edges = np.flatnonzero(~intersects[left.row])
    for index, right_edge in _iter_row_edge_pairs(left.row[remaining_edges], right):
        left_edge = remaining_edges[index]
        edges_intersect = _segments_intersect(
            left.start[:, left_edge],
            left.end[:, left_edge],
            right.start[:, right_edge],
            right.end[:, right_edge],
        )
        intersects[left.row[left_edge[edges_intersect]]] = True
    return pa.array(intersects)


@arrow_udf(BooleanType())
def intersect(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return whether two geometries intersect, including their boundaries but excluding the interiors of holes."""
    return _shapes_intersect(_extract_edges(left), _extract_edges(right), len(left))


@arrow_udf(BooleanType())
def contains_point(geometries: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """Return whether a point lies inside a geometry or on its boundary."""
    points = np.array([x, y], float)
    rows = np.arange(len(geometries))
    return _shapes_intersect(
        _Edges(points, points, rows, rows, rows), _extract_edges(geometries), len(rows)
    )


def _enclosed_area(edges: _Edges, edge_areas: np.ndarray, num_rows: int) -> np.ndarray:
    """Return shell area minus hole area per row. A ring's area is the sum of the signed areas under its edges."""
    ring_starts = _run_start_indices(edges.ring)
    ring_areas = np.abs(np.bincount(edges.ring, edge_areas)) * np.where(
        _run_start_indices(edges.part[ring_starts]), 1, -1
    )
    return np.bincount(edges.row[ring_starts], ring_areas, num_rows).astype(float)


@arrow_udf(_MEASURES_SCHEMA)
def measure(geometries: pa.Array) -> pa.Array:
    """Return a struct of each geometry's four bounds and ``area`` in square degrees. Bounds are null if it is empty."""
    edges = _extract_edges(geometries)
    (x1, y1), (x2, y2) = edges.start, edges.end
    bounds = np.full((4, len(geometries)), np.nan)
    for bound, reducer, values in zip(
        bounds, (np.fmin, np.fmin, np.fmax, np.fmax), (x2, y2, x2, y2)
    ):
        reducer.at(bound, edges.row, values)
    area = _enclosed_area(edges, (x2 - x1) * (y1 + y2) / 2, len(geometries))
    return pa.StructArray.from_arrays(
        [pa.array(values, from_pandas=True) for values in (*bounds, area)],
        _MEASURES_SCHEMA.names,
    )


@arrow_udf(DoubleType())
def area_within(geometries: pa.Array, boxes: pa.Array) -> pa.Array:
    """Return the area of the intersection of a geometry and a bounding box.

    No clipped polygon is built. Each edge is clipped to the box's longitude range, and the area between it and
    the box's southern side is integrated with the height clamped to the box.
    """
    edges = _extract_edges(geometries)
    xmin, ymin, xmax, ymax = np.array(boxes.flatten(), float)[:, edges.row]
    (x1, y1), (x2, y2) = edges.start, edges.end
    west, east = np.clip(np.sort([x1, x2], axis=0), xmin, xmax)
    slope = (y2 - y1) / np.where(x1 == x2, np.inf, x2 - x1)
    crossing_x = np.clip(
        x1 + ([ymin, ymax] - y1) / np.where(slope == 0, np.inf, slope), west, east
    )
    # The clamped edge is linear between breakpoints, so its midpoint height equals its mean height.
    breakpoints = np.sort([west, *crossing_x, east], axis=0)
    heights = (
        np.clip(
            y1 + slope * ((breakpoints[1:] + breakpoints[:-1]) / 2 - x1), ymin, ymax
        )
        - ymin
    )
    edge_areas = np.sign(x2 - x1) * (np.diff(breakpoints, axis=0) * heights).sum(axis=0)
    return pa.array(_enclosed_area(edges, edge_areas, len(geometries)))


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert rows of ``layer`` and ``geometry`` to the scanline intervals covered by each layer's geometries.

    Geometries are processed in chunks with a bounded number of crossings. Overlapping intervals are merged per chunk.
    """
    for batch in batches:
        batch = batch.sort_by("layer")
        layers, row_layer = np.unique(batch["layer"].to_numpy(), return_inverse=True)
        edges = _extract_edges(batch["geometry"])
        x, y = np.clip(
            np.nan_to_num([edges.start, edges.end]), [[-180], [-90]], [[180], [90]]
        ).swapaxes(0, 1)
        height = (y + SCANLINE_SLOPE * x) / SCANLINE_SPACING + _LINES / 2
        start_line, stop_line = np.ceil(np.sort(height, axis=0)).astype(int)
        crossings = stop_line - start_line

        part_starts = np.flatnonzero(_run_start_indices(edges.part))
        chunk_starts = part_starts[
            _run_start_indices(np.cumsum(crossings)[part_starts] // _PAIR_BATCH_SIZE)
        ]
        for chunk in np.split(np.arange(len(crossings)), chunk_starts[1:]):
            edge = np.repeat(chunk, crossings[chunk])
            line = np.arange(len(edge)) + np.repeat(
                stop_line[chunk] - np.cumsum(crossings[chunk]), crossings[chunk]
            )
            (x1, x2), (h1, h2) = x[:, edge], height[:, edge]
            x_offset = np.rint(
                (x1 + (line - h1) * (x2 - x1) / (h2 - h1) + 180) / INTERVAL_UNIT
            ).astype(int)
            # Pack (layer, line, offset) into one sort key. In key order, a part's crossings alternate entry and exit.
            sort_key = (
                row_layer[edges.row[edge]] * _LINES + line
            ) * _LINE_UNITS + x_offset
            west, east = np.sort(
                sort_key[np.lexsort([sort_key, edges.part[edge]])].reshape(-1, 2),
                axis=0,
            ).T
            if len(west):
                is_gap = west[1:] > east[:-1]
                line_key, west = np.divmod(west[np.append(True, is_gap)], _LINE_UNITS)
                columns = [
                    layers[line_key // _LINES],
                    line_key % _LINES,
                    west,
                    east[np.append(is_gap, True)] % _LINE_UNITS,
                ]
                yield pa.record_batch(columns, ["layer", "line", "west", "east"])
