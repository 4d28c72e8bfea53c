"""Run Python functions over text columns on the executors, in batches of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dinemart.llm.columns import text_or_empty
from dinemart.session import new_scratch_path
from dinemart.sources.storage import StoragePath

BATCH_BYTES = 3 * 1024 * 1024

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets it."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 3 * BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, so that it only needs to be installed on the driver."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = StoragePath(spark, f"{new_scratch_path(spark, 'code')}.zip")
    path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(path.uri())
    _CONTEXTS_WITH_PACKAGE.add(sc)


def map_texts(
    spark: SparkSession,
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to ``text_col`` as an Arrow UDF. Null texts are passed as empty strings."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in bounded_slices(texts):
                yield func(texts[batch_slice])

    return map_batches(text_or_empty(text_col))


def bounded_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``BATCH_BYTES`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // BATCH_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text as UTF-8 ``bytes``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Return each text as a ``str``, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]
