"""Thinning synthetic tracks holds only a few in memory at a time, regardless of how Spark batches their fixes."""

import numpy as np
import pyarrow as pa
import pytest

from fleetpace.operators import kernels


@pytest.mark.parametrize("batch_rows", [7, 100, 10_000])
def test_thin_partition_processes_whole_tracks_in_bounded_blocks(
    monkeypatch, batch_rows
):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 1, 2, 250, *rng.integers(1, 60, 100)])
    clock_s = np.arange(offsets[-1])
    lat, lon = (centre + rng.normal(0, 0.001, len(clock_s)) for centre in (52.2, 21.0))
    fixes = pa.record_batch({"clock_s": clock_s, "lat": lat, "lon": lon})
    original_thin_tracks = kernels.thin_tracks
    block_sizes = []
    expected = (
        original_thin_tracks(
            pa.ListArray.from_arrays(offsets, fixes.to_struct_array()), 100.0
        )
        .flatten()
        .to_pylist()
    )

    def spy_thin_tracks(tracks, tolerance_m):
        block_sizes.append(len(tracks.flatten()))
        return original_thin_tracks(tracks, tolerance_m)

    monkeypatch.setattr(kernels, "thin_tracks", spy_thin_tracks)
    monkeypatch.setattr(kernels, "_BLOCK_FIXES", 100)
    flagged_fixes = pa.table(fixes).append_column(
        "ends_track", pa.array(np.isin(clock_s + 1, offsets))
    )
    assert (
        pa.Table.from_batches(
            kernels.thin_partition(flagged_fixes.to_batches(batch_rows), 100.0)
        ).to_pylist()
        == expected
    )
    assert max(block_sizes) <= 250 + 100
    assert list(kernels.thin_partition([], 100.0)) == []
