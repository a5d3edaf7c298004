"""Iterative NumPy kernels that run inside Spark tasks, each on a bounded subset of the data."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from fleetpace.functions.geo import METRES_PER_DEGREE

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BOX_FIXES = 256
_LONG_SPAN_FIXES = 8 * _BOX_FIXES
_BLOCK_FIXES = 1 << 15


def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's ``(node, parent)`` edges so each node points to the smallest in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    yield pa.record_batch([nodes[is_child], nodes[root[is_child]]], schema=edges.schema)


def relax_region(key: tuple, edges: pa.Table, starts: pa.Table) -> pa.Table:
    """Compute the minimum cost of every node reachable from ``starts`` over one region's edges."""
    id_arrays = [
        edges["source"].to_numpy(),
        edges["target"].to_numpy(),
        starts["node"].to_numpy(),
    ]
    nodes = np.unique(np.concatenate(id_arrays))
    source, target, start = (np.searchsorted(nodes, ids) for ids in id_arrays)
    edge_cost = edges["cost"].to_numpy()
    cost = np.full(len(nodes), np.inf)
    prev_cost = np.full(len(nodes), np.inf)
    cost[start] = starts["cost"].to_numpy()
    while (active := (cost < prev_cost)[source]).any():
        prev_cost = cost.copy()
        np.minimum.at(
            cost, target[active], prev_cost[source[active]] + edge_cost[active]
        )
    reached = np.isfinite(cost)
    region_ids = np.full(reached.sum(), key[0].as_py())
    return pa.table(
        {"node": nodes[reached], "cost": cost[reached], "solved_in": region_ids}
    )


def _errors_m(fixes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return each fix's distance in metres from its time-interpolated position. Inputs are ``(time, lat, lon)``."""
    time, lat, lon = fixes
    fraction = (time - first[0]) / (last[0] - first[0])
    interp_lat, interp_lon = (
        first[axis] + (last[axis] - first[axis]) * fraction for axis in (1, 2)
    )
    east_offset = (lon - interp_lon) * np.cos(np.radians((lat + interp_lat) / 2))
    return np.hypot(east_offset, lat - interp_lat) * METRES_PER_DEGREE


def _find_max_error_fix(
    fixes: np.ndarray, boxes: np.ndarray, first: int, last: int
) -> tuple[float, int]:
    """Return a span's maximum error and the index of the earliest fix with it, pruning fixes by bounding box.

    The error is convex in each of time, latitude and longitude, so its maximum over a box is at a corner.
    """
    endpoints = (fixes[:, first].tolist(), fixes[:, last].tolist())
    first_box = (first + 1) // _BOX_FIXES
    time, lat, lon = boxes[:, :, first_box : (last - 1) // _BOX_FIXES + 1]
    corners = (
        time.clip(fixes[0, first + 1], fixes[0, last - 1])[:, None, None],
        lat[:, None],
        lon,
    )
    bounds = np.round(_errors_m(corners, *endpoints).max(axis=(0, 1, 2)) + 1e-7, 3)
    max_error, pivot = -1.0, last
    while True:
        box = int(bounds.argmax())
        start = max((first_box + box) * _BOX_FIXES, first + 1)
        stop = min((first_box + box + 1) * _BOX_FIXES, last)
        if (bounds[box], -start) < (max_error, -pivot):
            return max_error, pivot
        errors, bounds[box] = (
            np.round(_errors_m(fixes[:, start:stop], *endpoints), 3),
            -np.inf,
        )
        offset = int(errors.argmax())
        if (errors[offset], -start - offset) > (max_error, -pivot):
            max_error, pivot = errors[offset], start + offset


def _split_long_spans(
    fixes: np.ndarray, keep_mask: np.ndarray, tolerance_m: float
) -> None:
    """Split spans until each is short or within tolerance, updating ``keep_mask`` in place.

    A track oscillating between two positions shrinks by only a fix or two per split, so rescanning would be quadratic.
    """
    box_starts = np.arange(0, len(keep_mask), _BOX_FIXES)
    kept_indices = np.flatnonzero(keep_mask).tolist()
    boxes = np.stack(
        [
            ufunc.reduceat(fixes, box_starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        ],
        axis=1,
    )
    spans = list(zip(kept_indices, kept_indices[1:]))
    while spans:
        first, last = spans.pop()
        if last - first > _LONG_SPAN_FIXES:
            max_error, pivot = _find_max_error_fix(fixes, boxes, first, last)
            if max_error > tolerance_m:
                keep_mask[pivot] = True
                spans += [(first, pivot), (pivot, last)]


def thin_tracks(tracks: pa.ListArray, tolerance_m: float) -> pa.ListArray:
    """Simplify ``(clock_s, lat, lon)`` tracks with time-aware Douglas-Peucker, vectorized per recursion level."""
    rows = tracks.flatten()
    fixes = np.stack(
        [rows.field(name).to_numpy() for name in ("clock_s", "lat", "lon")]
    )
    offsets = tracks.offsets.to_numpy() - tracks.offsets[0].as_py()
    keep_mask = np.isin(np.arange(len(rows)), [offsets[:-1], offsets[1:] - 1])
    _split_long_spans(fixes, keep_mask, tolerance_m)

    kept_indices, candidates = np.flatnonzero(keep_mask), np.flatnonzero(~keep_mask)
    first, last = (
        kept_indices[np.cumsum(keep_mask)[candidates] + shift] for shift in (-1, 0)
    )
    while len(candidates):
        errors = np.round(
            _errors_m(
                *(fixes.take(indices, axis=1) for indices in (candidates, first, last))
            ),
            3,
        )
        is_span_start = np.diff(first, prepend=-1) != 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_error = np.maximum.reduceat(errors, span_starts)[span_ids]
        pivot = np.minimum.reduceat(
            np.where(errors == max_error, candidates, len(rows)), span_starts
        )[span_ids]
        keep_mask[pivot[max_error > tolerance_m]] = True
        is_pending = (max_error > tolerance_m) & (candidates != pivot)
        first, last = np.where(candidates > pivot, pivot, first), np.where(
            candidates < pivot, pivot, last
        )
        candidates, first, last = (
            candidates[is_pending],
            first[is_pending],
            last[is_pending],
        )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(keep_mask))[offsets], rows.filter(keep_mask)
    )


def _rebatch_by_track(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted fixes into blocks of bounded size, splitting only at track boundaries (``ends_track``)."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_FIXES):
            chunk = batch.slice(start, _BLOCK_FIXES)
            track_ends = np.flatnonzero(chunk["ends_track"]) + 1
            if len(track_ends) and sum(map(len, buffer)) + len(chunk) >= _BLOCK_FIXES:
                yield pa.concat_batches([*buffer, chunk.slice(0, track_ends[-1])])
                buffer, chunk = [], chunk.slice(track_ends[-1])
            buffer.append(chunk)
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def thin_partition(
    batches: Iterator[pa.RecordBatch], tolerance_m: float
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`thin_tracks` to a partition sorted in track order, without loading all of it into memory."""
    for block in _rebatch_by_track(batches):
        offsets = np.append(0, np.flatnonzero(block["ends_track"]) + 1)
        tracks = pa.ListArray.from_arrays(
            offsets, block.drop_columns("ends_track").to_struct_array()
        )
        yield pa.RecordBatch.from_struct_array(
            thin_tracks(tracks, tolerance_m).flatten()
        )
