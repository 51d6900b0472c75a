"""Arrow batch helpers for the vectorized per-partition kernels."""

from __future__ import annotations

# Rows turned into dense matrices at a time inside a task, whatever the Arrow batch size.
CHUNK_ROWS = 8192


def chunks(batches, rows: int = CHUNK_ROWS):
    """Non-empty slices of at most ``rows`` rows of each Arrow record batch, in order."""
    for rb in batches:
        for start in range(0, rb.num_rows, rows):
            yield rb.slice(start, rows)
