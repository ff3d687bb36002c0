"""Decode per-run array files on the executors."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from sunledger.functions.numbers import nan_to_null
from sunledger.schemas import CUBE, DOUBLE, INT, LONG, STRING, TIME, make_schema
from sunledger.session import pickle_by_value, ensure_parallelism
from sunledger.workspace import materialise

Decoder = Callable[[bytes], Mapping[str, np.ndarray]]

# The axes of a run's ``hindcast`` array, in order, mapped to their allowed NumPy dtype kinds.
AXES = {
    "init_time_utc": "M",
    "target_datetime_utc": "M",
    "gsp_id": "iu",
    "output_label": "US",
}

_FILE_FIELDS = {
    "file_id": LONG,
    "backtest_id": LONG,
    "model": STRING,
    "file_path": STRING,
}
QUARANTINE_SCHEMA = make_schema(**_FILE_FIELDS, reason=STRING)
EMPTY_FILE_REASON = "the file is empty"
_DECODED_SCHEMA = make_schema(
    **_FILE_FIELDS,
    reason=STRING,
    init_time=TIME,
    gsp_id=ArrayType(LONG),
    output_label=ArrayType(STRING),
    horizon_mins=ArrayType(INT),
    hindcast=ArrayType(DOUBLE),
)
# Magic bytes of classic NetCDF and NetCDF-4 files.
_NETCDF_SIGNATURES = (b"CDF\x01", b"CDF\x02", b"\x89HDF\r\n\x1a\n")
_CELLS_PER_BLOCK = 2048
_CELLS_PER_BATCH = 1 << 20


def _read_array(npy_bytes: bytes) -> np.ndarray:
    """Read an NPY array, checking its declared size against the data before allocating memory."""
    stream = io.BytesIO(npy_bytes)
    is_v1 = npy.read_magic(stream) == (1, 0)
    read_header = npy.read_array_header_1_0 if is_v1 else npy.read_array_header_2_0
    shape, _, dtype = read_header(stream)
    if math.prod(shape) * max(dtype.itemsize, 1) > len(npy_bytes) - stream.tell():
        raise ValueError(
            f"an array of shape {shape} is declared in {len(npy_bytes)} bytes"
        )
    return npy.read_array(io.BytesIO(npy_bytes), allow_pickle=False)


def decode_npz(content: bytes) -> dict[str, np.ndarray]:
    """Decode the axes and values of an NPZ archive. Pickled objects are never loaded."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {
            name: _read_array(archive.read(f"{name}.npy"))
            for name in (*AXES, "hindcast")
        }


def decode_netcdf(content: bytes) -> dict[str, np.ndarray]:
    """Decode the axes and values of a NetCDF file. Requires the ``netcdf`` extra on executors."""
    import xarray

    with xarray.open_dataset(io.BytesIO(content)) as dataset:
        values = dataset["hindcast"].transpose(*AXES)
        arrays = {name: values[name].to_numpy() for name in AXES}
        labels = np.array(arrays["output_label"].tolist())
        return arrays | {"output_label": labels, "hindcast": values.to_numpy()}


def decode_run(content: bytes) -> dict[str, np.ndarray]:
    """Decode a NetCDF or NPZ file, detecting the format from its magic bytes."""
    return (
        decode_netcdf(content)
        if content.startswith(_NETCDF_SIGNATURES)
        else decode_npz(content)
    )


def _validate_run(arrays: Mapping[str, np.ndarray]) -> dict:
    """Return a run with values indexed by region, label and horizon, or raise if it is invalid."""
    axes = [np.atleast_1d(arrays[name]) for name in AXES]
    for (name, allowed_kinds), axis in zip(AXES.items(), axes):
        if axis.ndim != 1 or axis.dtype.kind not in allowed_kinds:
            raise ValueError(
                f"axis {name} has shape {axis.shape} and type {axis.dtype}"
            )
        if len(np.unique(axis)) < len(axis) or (
            allowed_kinds == "M" and np.isnat(axis).any()
        ):
            raise ValueError(f"axis {name} has repeated or missing values")
    init_times, target_times, regions, labels = axes
    values = arrays["hindcast"]
    expected_shape = tuple(len(axis) for axis in axes)
    if len(init_times) != 1:
        raise ValueError(f"a run has one init time, this file has {len(init_times)}")
    if values.shape != expected_shape or values.dtype.kind not in "fiu":
        raise ValueError(
            f"hindcast is {values.dtype} of shape {values.shape}; its axes: {expected_shape}"
        )
    if values.size == 0:
        raise ValueError("the file holds no cells")
    return {
        "init_time": init_times.astype("datetime64[us]")[0],
        "horizon_mins": np.trunc(
            (target_times - init_times[0]) / np.timedelta64(1, "m")
        ).astype(np.int32),
        "gsp_id": regions.astype(np.int64),
        "output_label": pa.array(labels.tolist(), pa.string()).to_pylist(),
        "hindcast": values[0].transpose(1, 2, 0),
    }


def _decode_blocks(file: dict, decode: Decoder | None) -> Iterator[dict]:
    """Decode a file into one row per block of regions, or a single error row with a ``reason``."""
    if decode is None:
        decode = (
            decode_npz if (file["file_path"] or "").endswith(".npz") else decode_run
        )
    try:
        content = file.pop("file_bytes")
        if not content:
            raise ValueError(EMPTY_FILE_REASON)
        run = _validate_run(decode(content))
    except (ImportError, MemoryError):
        # These are executor errors. The file may be valid, so the task must fail.
        raise
    except Exception as error:
        # Corrupt input can make a decoder raise almost any exception, so quarantine the file.
        yield file | {"reason": f"{type(error).__name__}: {error}", "hindcast": []}
        return
    regions_per_block = max(1, _CELLS_PER_BLOCK // run["hindcast"][0].size)
    for start in range(0, len(run["gsp_id"]), regions_per_block):
        region_slice = slice(start, start + regions_per_block)
        values = run["hindcast"][region_slice].astype(np.float64).ravel()
        yield file | run | {"gsp_id": run["gsp_id"][region_slice], "hindcast": values}


def _decode_files(
    decode: Decoder | None, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    buffer, cell_count = [], 0
    for block in (block for file in files for block in _decode_blocks(file, decode)):
        buffer.append(block)
        cell_count += len(block["hindcast"]) + 1
        if cell_count >= _CELLS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, cell_count = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _cells(blocks: DataFrame) -> DataFrame:
    """Explode each block along its three axes into one row per cell."""
    flat_index = lit(0)
    for axis in ("gsp_id", "output_label", "horizon_mins"):
        other_columns = [
            name for name in blocks.columns if name not in (axis, "place", "index")
        ]
        blocks = blocks.select(
            *other_columns,
            (flat_index * size(axis)).alias("place"),
            posexplode(axis).alias("index", axis),
        )
        flat_index = col("place") + col("index")
    return blocks.withColumn(
        "hindcast", nan_to_null(get("hindcast", flat_index))
    ).select(*CUBE.names)


def ingest_run_files(
    files: DataFrame, decode: Decoder | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the cube cells of all readable files, and the quarantined files with a ``reason``.

    Each file is decoded once and fully validated before any of its rows are emitted. ``decode``
    converts a file's bytes to named arrays; by default a ``.npz`` file must be an NPZ archive, and
    any other file may be NPZ or NetCDF. Out-of-memory and import errors fail the job instead of
    quarantining the file.
    """
    decode_batches = partial(
        pickle_by_value(_decode_files), decode, to_arrow_schema(_DECODED_SCHEMA)
    )
    decoded = materialise(
        ensure_parallelism(files, "file_id").mapInArrow(decode_batches, _DECODED_SCHEMA)
    )
    is_readable = col("reason").isNull()
    quarantined = decoded.filter(~is_readable).select(*QUARANTINE_SCHEMA.names)
    return _cells(decoded.filter(is_readable)), quarantined
