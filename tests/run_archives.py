"""Helpers for building synthetic forecast runs as NPZ archives."""

import io

import numpy as np

from tests.support import at


def make_run_arrays(num_regions=2, init=at()):
    init = np.datetime64(init, "ns")
    values = (
        np.arange(3 * num_regions * 2, dtype=np.float32).reshape(1, 3, num_regions, 2)
        / 10
    )
    values[0, 0, 0, 1] = np.nan
    return {
        "init_time_utc": np.array([init]),
        "target_datetime_utc": init + np.array([30, 60, 120], "timedelta64[m]"),
        "gsp_id": np.arange(num_regions) * 2**33,
        "output_label": np.array(["forecast_mw", "β"]),
        "hindcast": values,
    }


def make_archive(arrays):
    buffer = io.BytesIO()
    np.savez(
        buffer, **{name: array for name, array in arrays.items() if array is not None}
    )
    return buffer.getvalue()
