"""Encoding and decoding of WKB footprints.

A footprint is a list of parts, each a list of rings, each a list of points; a part's first ring is its shell and
the others are holes. A Point is one ring of one point, and an empty geometry has no parts. Spark has no built-in
expression for the bytes of a double, so this requires Python UDFs. They are vectorised over each batch.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_get,
    bit_or,
    call_function,
    conv,
    flatten,
    lit,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StringType

# WKB type codes keyed by GeoJSON type name.
TYPE_NUMBERS = {
    "Point": 1,
    "LineString": 2,
    "Polygon": 3,
    "MultiPoint": 4,
    "MultiLineString": 5,
    "MultiPolygon": 6,
    "GeometryCollection": 7,
}
POINT, POLYGON, MULTI_POLYGON = (
    TYPE_NUMBERS[name] for name in ("Point", "Polygon", "MultiPolygon")
)

_HEADER_BYTES = 5
_COUNT_BYTES = 4
_POINT_BYTES = 16

# Pickle the UDFs and their helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def type_number(geometry: Column | str) -> Column:
    """Read the geometry type code from a WKB header in either byte order."""
    little_endian = F.hex(substring(geometry, 1, 1)) == "01"
    low_byte = when(little_endian, substring(geometry, 2, 1)).otherwise(
        substring(geometry, 5, 1)
    )
    return conv(F.hex(low_byte), 16, 10).cast("int")


def geometry_types(geometry: Column | str) -> Column:
    """Aggregate the distinct geometry type names in a group, ordered by WKB type code."""
    type_mask = bit_or(call_function("shiftleft", lit(1), type_number(geometry)))
    names = array(*map(lit, TYPE_NUMBERS))
    return F.filter(names, lambda _, index: bit_get(type_mask, index + 1) == 1)


def to_wkb(type_code: Column, coords_col: str) -> Column:
    """Encode a type code and the nested points in ``coords_col`` as little-endian 2-D WKB, preserving order."""
    # Pass flattened lists, because Arrow crashes on a batch in which all deeply nested lists are empty.
    rings = flatten(coords_col)
    return _encode_batch(
        type_code, transform(coords_col, size), transform(rings, size), flatten(rings)
    )


@arrow_udf(BinaryType())
def _encode_batch(
    type_codes: pa.Array,
    rings_per_part: pa.Array,
    points_per_ring: pa.Array,
    points: pa.Array,
) -> pa.Array:
    """Encode a batch into one buffer: compute offsets, write headers, then fill the rest with coordinates."""
    row_type = type_codes.fill_null(0).to_numpy()
    num_parts = pc.list_value_length(rings_per_part).fill_null(0).to_numpy()
    num_rings = rings_per_part.flatten().to_numpy()
    ring_sizes = points_per_ring.flatten().to_numpy()
    part_row = np.repeat(np.arange(len(num_parts)), num_parts)
    ring_part = np.repeat(np.arange(len(num_rings)), num_rings)
    has_header = row_type[part_row] == MULTI_POLYGON
    has_count = row_type[part_row[ring_part]] != POINT
    is_empty_point = (row_type == POINT) & (num_parts == 0)

    first_part = _sizes_to_offsets(num_parts)
    first_ring = _sizes_to_offsets(num_rings)
    base_bytes = (
        (row_type > 0) * _HEADER_BYTES
        + (row_type > POINT) * _COUNT_BYTES
        + is_empty_point * _POINT_BYTES
    )
    row_bytes = _sizes_to_offsets(base_bytes)
    part_bytes = _sizes_to_offsets(has_header * (_HEADER_BYTES + _COUNT_BYTES))
    ring_bytes = _sizes_to_offsets(has_count * _COUNT_BYTES + ring_sizes * _POINT_BYTES)
    row_pos = row_bytes + part_bytes[first_part] + ring_bytes[first_ring[first_part]]
    part_pos = row_bytes[part_row + 1] + part_bytes[:-1] + ring_bytes[first_ring[:-1]]
    ring_pos = (
        row_bytes[part_row[ring_part] + 1] + part_bytes[ring_part + 1] + ring_bytes[:-1]
    )

    data = np.empty(row_pos[-1], np.uint8)
    is_unwritten = np.ones(row_pos[-1], bool)

    def write(pos: np.ndarray, values: np.ndarray | float, dtype: str) -> None:
        byte_idx = (pos[:, None] + np.arange(np.dtype(dtype).itemsize)).ravel()
        data[byte_idx], is_unwritten[byte_idx] = (
            np.full(len(pos), values, dtype).view(np.uint8),
            False,
        )

    num_children = np.where(
        row_type == MULTI_POLYGON, num_parts, np.diff(first_ring[first_part])
    )
    for pos, type_code, count in (
        (row_pos[:-1], row_type, num_children),
        (part_pos, has_header * POLYGON, num_rings),
    ):
        write(pos[type_code > 0], 1, "u1")
        write(pos[type_code > 0] + 1, type_code[type_code > 0], "<u4")
        write(pos[type_code > POINT] + _HEADER_BYTES, count[type_code > POINT], "<u4")
    write(ring_pos[has_count], ring_sizes[has_count], "<u4")
    write(row_pos[:-1][is_empty_point] + _HEADER_BYTES, complex(np.nan, np.nan), "<c16")
    data[is_unwritten] = np.frombuffer(
        np.array(points.flatten().flatten(), "<f8").T.tobytes(), np.uint8
    )

    buffers = [None, pa.py_buffer(row_pos.astype(np.int32)), pa.py_buffer(data)]
    return pc.if_else(
        type_codes.is_valid(),
        pa.Array.from_buffers(pa.binary(), len(row_type), buffers),
        None,
    )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=int)])


class GeometryBatch(NamedTuple):
    """A batch of decoded footprints, stored as flat arrays in input order.

    ``number`` is each row's WKB type code, or 0 if the row is malformed or not a footprint. ``part_row`` maps parts
    to rows, ``ring_part`` maps rings to parts, ``ring_size`` counts points per ring, and ``points`` is a (2, n) array.
    """

    number: np.ndarray
    part_row: np.ndarray
    ring_part: np.ndarray
    ring_size: np.ndarray
    points: np.ndarray


def decode(geometries: pa.Array) -> GeometryBatch:
    """Decode points, polygons and multipolygons in either byte order, one ring at a time across all rows."""
    geometries = geometries.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(geometries.buffers()[1], int)[geometries.offset :][
        : len(geometries) + 1
    ]
    data = geometries.buffers()[2].to_pybytes() + bytes(_POINT_BYTES)

    def read(pos: np.ndarray, little_endian: np.ndarray, dtype: str) -> np.ndarray:
        values = np.ndarray(
            len(data) - np.dtype(dtype).itemsize, dtype, data, strides=1
        )[pos]
        return np.where(little_endian, values, values.byteswap())

    def is_little_endian(pos: np.ndarray) -> np.ndarray:
        return np.frombuffer(data, np.uint8)[pos] != 0

    pos, ends = offsets[:-1].copy(), offsets[1:]
    row_type = read(pos + 1, is_little_endian(pos), "<u4")
    is_valid = pos < ends
    rings_left = np.zeros_like(pos)
    last_header_pos = pos.copy()
    parts = [np.empty(0, int)]
    rings = [np.empty((2, 0), int)]
    while len(active_rows := np.flatnonzero(is_valid & (pos < ends))):
        ring_rows = active_rows[rings_left[active_rows] > 0]
        header_rows = active_rows[rings_left[active_rows] == 0]
        sizes = read(
            pos[ring_rows], is_little_endian(last_header_pos[ring_rows]), "<u4"
        ).astype(int)
        rings.append([pos[ring_rows] + _COUNT_BYTES, sizes])
        pos[ring_rows] += _COUNT_BYTES + sizes * _POINT_BYTES
        rings_left[ring_rows] -= 1

        # A multipolygon is just a header followed by its polygons.
        header_pos = last_header_pos[header_rows] = pos[header_rows]
        type_code = read(header_pos + 1, is_little_endian(header_pos), "<u4")
        is_point = type_code == POINT
        is_polygon = type_code == POLYGON
        is_valid[header_rows] = is_point | is_polygon | (type_code == MULTI_POLYGON)
        parts.append(header_pos[is_point | is_polygon])
        rings.append(
            [header_pos[is_point] + _HEADER_BYTES, np.ones(is_point.sum(), int)]
        )
        rings_left[header_rows] = is_polygon * read(
            header_pos + _HEADER_BYTES, is_little_endian(header_pos), "<u4"
        )
        pos[header_rows] += _HEADER_BYTES + np.where(
            is_point, _POINT_BYTES, _COUNT_BYTES
        )
    is_valid &= (pos == ends) & (rings_left == 0)

    part_pos, (ring_pos, sizes) = np.sort(np.concatenate(parts)), np.hstack(rings)
    part_pos = part_pos[is_valid[np.searchsorted(ends, part_pos, "right")]]
    valid_rings = np.flatnonzero(
        is_valid[np.searchsorted(ends, ring_pos - _HEADER_BYTES, "right")]
    )
    valid_rings = valid_rings[np.argsort(ring_pos[valid_rings])]
    ring_pos = ring_pos[valid_rings]
    sizes = sizes[valid_rings]
    ring_part = np.searchsorted(part_pos, ring_pos) - 1
    point_pos = (
        np.repeat(ring_pos - _sizes_to_offsets(sizes)[:-1] * _POINT_BYTES, sizes)
        + np.arange(sizes.sum()) * _POINT_BYTES
    )
    points = read(
        point_pos + [[0], [_POINT_BYTES // 2]],
        np.repeat(is_little_endian(part_pos)[ring_part], sizes),
        "<f8",
    )
    return GeometryBatch(
        row_type * is_valid,
        np.searchsorted(ends, part_pos, "right"),
        ring_part,
        sizes,
        points,
    )


@arrow_udf(StringType())
def to_geojson(geometries: pa.Array) -> pa.Array:
    """Convert a footprint to a GeoJSON string with exact coordinates, or null if it cannot be decoded."""
    row_type, part_row, ring_part, ring_size, points = decode(geometries)

    def concat(*fragments: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(*fragments, "")

    def join_by_parent(
        texts: pa.Array, parent_idx: np.ndarray, num_parents: int
    ) -> pa.Array:
        offsets = np.searchsorted(parent_idx, np.arange(num_parents + 1)).astype(
            np.int32
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, texts), ",")

    # An empty point is encoded as NaN, which JSON cannot represent.
    is_finite = np.isfinite(points).all(axis=0)
    x, y = (pa.array(axis[is_finite]).cast(pa.string()) for axis in points)
    point_ring = np.repeat(np.arange(len(ring_size)), ring_size)[is_finite]
    texts = join_by_parent(concat("[", x, ",", y, "]"), point_ring, len(ring_size))
    texts = pc.if_else(
        row_type[part_row[ring_part]] == POINT,
        pc.ascii_trim(texts, "[]"),
        concat("[", texts, "]"),
    )
    texts = join_by_parent(texts, ring_part, len(part_row))
    texts = pc.if_else(
        row_type[part_row] == MULTI_POLYGON, concat("[", texts, "]"), texts
    )
    type_names = pa.array([None, *TYPE_NUMBERS]).take(row_type)
    return concat(
        '{"type":"',
        type_names,
        '","coordinates":[',
        join_by_parent(texts, part_row, len(row_type)),
        "]}",
    )
