"""Slow reference geometry using exact rational arithmetic, for validating the vectorised functions.

A shape is a list of parts, each a list of closed rings. A point is a single ring with one vertex.
"""

import io
import struct
from fractions import Fraction
from functools import cache
from itertools import pairwise


def rectangle(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]


def point_wkb(x, y):
    return struct.pack("<BIdd", 1, 1, x, y)


def polygon_wkb(*rings, order="<"):
    wkb = struct.pack(f"{order}BII", order == "<", 3, len(rings))
    for ring in rings:
        wkb += struct.pack(f"{order}I", len(ring)) + b"".join(
            struct.pack(f"{order}dd", *point) for point in ring
        )
    return wkb


def multipolygon_wkb(*parts):
    return struct.pack("<BII", 1, 6, len(parts)) + b"".join(
        polygon_wkb(*rings) for rings in parts
    )


@cache
def shape_of(wkb):
    stream = io.BytesIO(wkb)

    def read_geometry():
        order = "<" if stream.read(1) == b"\1" else ">"

        def read_number(fmt):
            return struct.unpack(order + fmt, stream.read(struct.calcsize(fmt)))[0]

        def read_points(count):
            return [
                (Fraction(read_number("d")), Fraction(read_number("d")))
                for _ in range(count)
            ]

        geometry_type = read_number("I")
        if geometry_type == 1:
            return [[read_points(1)]]
        if geometry_type == 3:
            return [[read_points(read_number("I")) for _ in range(read_number("I"))]]
        return [part for _ in range(read_number("I")) for part in read_geometry()]

    return [part for part in read_geometry() if part]


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _segments(shape):
    return [
        segment
        for part in shape
        for ring in part
        for segment in pairwise(ring + ring[:1])
    ]


def _ring_contains_point(ring, point):
    upward_crossings = sum(
        a[1] <= point[1] < b[1] and _cross_product(a, b, point) > 0
        for a, b in pairwise(ring)
    )
    downward_crossings = sum(
        b[1] <= point[1] < a[1] and _cross_product(a, b, point) < 0
        for a, b in pairwise(ring)
    )
    return upward_crossings != downward_crossings


def contains(shape, x, y):
    point = Fraction(x), Fraction(y)
    if any(
        _cross_product(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
        for a, b in _segments(shape)
    ):
        return True
    return any(
        _ring_contains_point(shell, point)
        and not any(_ring_contains_point(hole, point) for hole in holes)
        for shell, *holes in shape
    )


def intersects(left, right):
    for shape, other in ((left, right), (right, left)):
        if any(contains(other, *vertex) for vertex, _ in _segments(shape)):
            return True
    return any(
        _cross_product(a, b, c) * _cross_product(a, b, d) < 0
        and _cross_product(c, d, a) * _cross_product(c, d, b) < 0
        for a, b in _segments(left)
        for c, d in _segments(right)
    )


def area_within(shape, xmin, ymin, xmax, ymax):
    def clipped_area(ring):
        for axis, limit, sign in (
            (0, xmin, 1),
            (0, xmax, -1),
            (1, ymin, 1),
            (1, ymax, -1),
        ):
            clipped_ring = []
            for a, b in pairwise(ring + ring[:1]):
                signed_dist_a, signed_dist_b = (
                    sign * (point[axis] - Fraction(limit)) for point in (a, b)
                )
                if signed_dist_a >= 0:
                    clipped_ring.append(a)
                if signed_dist_a * signed_dist_b < 0:
                    t = signed_dist_a / (signed_dist_a - signed_dist_b)
                    clipped_ring.append(
                        (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))
                    )
            ring = clipped_ring
        return (
            abs(sum(_cross_product((0, 0), a, b) for a, b in pairwise(ring + ring[:1])))
            / 2
        )

    return float(
        sum(
            clipped_area(shell) - sum(map(clipped_area, holes))
            for shell, *holes in shape
        )
    )


def union_area(shapes, strips_per_band=16):
    """Approximate the union area by integrating scanline coverage over thin strips between vertex latitudes."""
    parts = [
        [(*map(float, a), *map(float, b)) for a, b in _segments([part])]
        for shape in shapes
        for part in shape
    ]
    area = 0.0
    for south, north in pairwise(sorted({edge[1] for part in parts for edge in part})):
        active_edges = [
            [
                edge
                for edge in part
                if min(edge[1], edge[3]) <= south < max(edge[1], edge[3])
            ]
            for part in parts
        ]
        for strip in range(strips_per_band):
            y = south + (north - south) * (strip + 0.5) / strips_per_band
            intervals = []
            for edges in filter(None, active_edges):
                xs = sorted(
                    x1 + (y - y1) * (x2 - x1) / (y2 - y1) for x1, y1, x2, y2 in edges
                )
                intervals += zip(xs[::2], xs[1::2])
            max_east = -180.0
            for west, east in sorted(intervals):
                area += (
                    max(east - max(west, max_east), 0)
                    * (north - south)
                    / strips_per_band
                )
                max_east = max(max_east, east)
    return area
