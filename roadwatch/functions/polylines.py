"""Vectorized polyline simplification of multiple tracks, for use inside a Spark task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd


def douglas_peucker_mask(
    times: np.ndarray,
    positions: np.ndarray,
    is_track_start: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run Douglas-Peucker on concatenated tracks and return a mask of the points to keep.

    Error is the distance along the road between a point and the chord at the same timestamp. Each
    iteration keeps the maximum-error point of every segment that still exceeds the tolerance.
    """
    times, positions = times.astype(np.longdouble), positions.astype(np.longdouble)

    def compute_error(
        point: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        chord = (positions[right] - positions[left]) * (times[point] - times[left])
        return np.abs(
            positions[point] - positions[left] - chord / (times[right] - times[left])
        )

    mask = is_track_start | np.roll(is_track_start, -1)
    # If a point deviates from its neighbours' chord by more than twice the tolerance, no chord fits
    # all three. Keeping such points up front avoids one iteration per point on zigzag tracks, such
    # as those caused by vehicles sharing an id.
    interior = np.flatnonzero(~mask)
    mask[interior] = compute_error(interior, interior - 1, interior + 1) > 2 * tolerance

    anchors = np.flatnonzero(mask)
    pending = np.flatnonzero(~mask)
    next_anchor = np.searchsorted(anchors, pending)
    left, right = anchors[next_anchor - 1], anchors[next_anchor]
    while pending.size:
        errors = compute_error(pending, left, right)
        is_segment_start = np.diff(left, prepend=-1) != 0
        starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(errors, starts)[segment_ids]
        candidates = np.where(errors == max_error, pending, len(mask))
        split_idx = np.minimum.reduceat(candidates, starts)[segment_ids]
        exceeds_tolerance = max_error > tolerance
        mask[split_idx[exceeds_tolerance]] = True
        is_after = pending > split_idx
        is_pending = exceeds_tolerance & (pending != split_idx)
        left, right = np.where(is_after, split_idx, left), np.where(
            is_after, right, split_idx
        )
        pending, left, right = pending[is_pending], left[is_pending], right[is_pending]
    return mask


def simplify_tracks(
    batches: Iterator[pd.DataFrame], keys: Sequence[str], tolerance: float
) -> Iterator[pd.DataFrame]:
    """Simplify tracks across batches of points, which must be sorted by ``keys`` and ``time_s``."""

    def mark_track_starts(points: pd.DataFrame) -> np.ndarray:
        key_changes = [np.diff(points[key].to_numpy()) != 0 for key in keys]
        return np.append(True, np.any(key_changes, axis=0))

    def simplify(points: pd.DataFrame) -> pd.DataFrame:
        times = points["time_s"].to_numpy()
        positions = points["pos"].to_numpy()
        return points[
            douglas_peucker_mask(times, positions, mark_track_starts(points), tolerance)
        ]

    buffered_track = None
    for batch in filter(len, batches):
        points = pd.concat([buffered_track, batch], ignore_index=True)
        last_track_start = np.flatnonzero(mark_track_starts(points))[-1]
        buffered_track = points[last_track_start:]
        if last_track_start:
            yield simplify(points[:last_track_start])
    if buffered_track is not None:
        yield simplify(buffered_track)
