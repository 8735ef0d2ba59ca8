"""Split a large step into chunks that are processed sequentially.

Shuffle files stay on disk until everything that reads them has finished. Checkpointing each chunk before starting the
next limits disk usage to the shuffle files of one chunk at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Smaller chunks aren't worth the job overhead, and each chunk scans the whole input. Neither limit affects results.
MIN_PORTION_ROWS = 2**19
MAX_PORTIONS = 4


def split_into_chunks(rows: DataFrame, key: str, n_rows: int) -> list[DataFrame]:
    """Hash-partition ``rows`` into chunks with disjoint ``key`` values. ``n_rows`` is the equivalent size in rating rows."""
    n_chunks = min(n_rows // MIN_PORTION_ROWS, MAX_PORTIONS)
    if n_chunks < 2:
        return [rows]
    return [
        rows.filter(pmod(xxhash64(key), lit(n_chunks)) == chunk_id)
        for chunk_id in range(n_chunks)
    ]
