"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a DataFrame with one row per non-zero counter.

The width must grow with the corpus, or the counters would saturate. A DataFrame scales to any width, whereas an array
would have to fit in each task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup_join


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: `depth` hash layers of `width` counters each."""

    width: int
    depth: int

    def counters(self, df: DataFrame, key: str) -> DataFrame:
        """Return counters as `cell` and `count`. Each partition builds a partial sketch, merged in the shuffle."""
        cells = F.array(*(self._cell(key, layer) for layer in range(self.depth)))
        return df.select(F.explode(cells).alias("cell")).groupBy("cell").count()

    def at_least(
        self, df: DataFrame, key: str, counters: DataFrame, min_count: int
    ) -> DataFrame:
        """Keep rows whose estimated key count is at least `min_count`, with false positives but no false negatives."""
        frequent_cells = counters.filter(F.col("count") >= min_count).select("cell")
        for layer in range(self.depth):
            layer_cells = frequent_cells.filter(
                F.col("cell").between(layer * self.width, (layer + 1) * self.width - 1)
            )
            df = lookup_join(
                df.withColumn("cell", self._cell(key, layer)),
                layer_cells,
                "cell",
                "left_semi",
            )
        return df.drop("cell")

    def _cell(self, key: str, layer: int) -> Column:
        return (
            F.pmod(F.xxhash64(F.lit(layer), key), F.lit(self.width))
            + layer * self.width
        )
