"""A size-bounded Bloom filter for dropping most non-matching keys before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, pmod

_CELLS_PER_KEY = 4
_MAX_CELLS = 1 << 23
# A key maps to one 64-bit cell. The key's six bits at each of these offsets select a bit within it.
_PROBES = range(28, 64, 6)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter of at most 64 MB. The false positive rate grows with key count."""

    cells: Broadcast

    @classmethod
    def of(cls, df: DataFrame, max_cells: int = _MAX_CELLS) -> BloomFilter:
        """Build a filter from a materialized DataFrame whose `key` column is a 64-bit hash."""
        n_cells = min(_CELLS_PER_KEY * df.count() + 1, max_cells)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _PROBES
        )
        cell_masks = df.groupBy(pmod("key", n_cells).cast("int")).agg(
            bit_or(expr(mask_sql))
        )
        indices, values = (column.to_numpy() for column in cell_masks.toArrow().columns)
        cells = np.zeros(n_cells, np.int64)
        cells[indices] = values
        return cls(df.sparkSession.sparkContext.broadcast(cells))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be present. There are no false negatives."""
        cells = self.cells.value
        key_cells = cells[keys % len(cells)]
        return np.all(
            [key_cells >> (keys >> shift & 63) & 1 for shift in _PROBES], axis=0
        )
