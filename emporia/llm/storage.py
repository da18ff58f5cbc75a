"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporia.llm.words import buffers
from emporia.session import checkpoint_root


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the stored table.

    Cuts the lineage like ``checkpoint()``, in compressed columns; a lost executor
    loses nothing.  The files stay until the checkpoint folder is cleaned.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/emporia-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
