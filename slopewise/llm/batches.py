"""How many texts a Python worker is sent, and works on, at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 1000
BYTES_AT_ONCE = 8_000_000

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after holding the session's Arrow batches to ``ROWS_AT_ONCE`` rows.

    Rows that carry whole texts are large: the session's usual 10,000 of them take
    hundreds of megabytes beside the executor's heap.  A lower setting stays as it is.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= ROWS_AT_ONCE:
        conf.set(_SETTING, str(ROWS_AT_ONCE))
    return docs


def slices_by_size(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BYTES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of each have about ``most`` bytes, or are a single one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.nonzero(np.diff(part))[0] + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
