"""Filtering rows by a verdict on their text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, start: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows whose text passes, with all columns as they are.

    ``start`` is called once in each task; what it returns gets the texts of a
    batch and gives a boolean for each. Rows pass through the same task that
    judges them, so neither a join nor a shuffle moves the texts.
    """
    at = [name.lower() for name in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = start()
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(judge(batch.column(at))))

    return docs.mapInArrow(run, docs.schema)
