"""Apply an array kernel to a text column as an Arrow UDF."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.kernels.arrays import iter_batch_slices
from plaudit.llm.relations import text_bytes
from plaudit.session import ship_package

# A kernel's scratch arrays are many times the size of its input, and it runs fastest when they fit in the CPU cache.
SLICE_BYTES = 256 << 10


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``kernel``, which returns one value per binary text, to slices of bounded size. Null is treated as empty."""
    ship_package(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in iter_batch_slices(texts, SLICE_BYTES)
            ]
        )

    return apply_kernel(text_bytes(text))
