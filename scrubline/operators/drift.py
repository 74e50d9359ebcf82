"""How far the values of each load lie from those of all loads before it.

The distance is the greatest difference between the two shares of values up to any
value (the Kolmogorov-Smirnov statistic). It is exact: values are counted per load,
dealt to ranges in order, and every range is gone through once for all loads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import checkpoint_dir

RANGES = 64
BLOCK_VALUES = 256
"""Distinct values that are compared at a time, each for all loads."""


def distances_to_earlier(values: DataFrame, n_loads: int) -> DataFrame:
    """Per place of a load: distance between its values and those of all places before.

    ``values`` has place (0 to ``n_loads`` - 1, the order of the loads) and value,
    null ones not counting. A load without values, or with none before it, is not in
    the result. The driver gets one number per load and range.
    """
    checkpoint_dir(values.sparkSession)  # makes sure that there is one
    counts = values.where("value IS NOT NULL").groupBy("value", "place").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(RANGES, "value").sortWithinPartitions("value").withColumn("part", F.spark_partition_id()).checkpoint()
    found = ranged.groupBy("part", "place").agg(F.sum("n")).collect()
    sums = np.zeros((max((r[0] for r in found), default=0) + 2, n_loads))
    for part, place, n in found:
        sums[part + 1, place] = n
    starts, own = np.cumsum(sums, axis=0)[:-1], sums.sum(axis=0)
    earlier = np.cumsum(own) - own
    compared = np.flatnonzero((own > 0) & (earlier > 0))

    def block_distances(block: pd.DataFrame, below: np.ndarray) -> np.ndarray:
        """Greatest differences at the block's values; ``below`` counts each load's values before them and is moved on."""
        at = (block["value"] != block["value"].shift()).cumsum().to_numpy() - 1
        upto = np.zeros((at[-1] + 1, n_loads))
        np.add.at(upto, (at, block["place"].to_numpy()), block["n"].to_numpy())
        upto = np.cumsum(upto, axis=0) + below
        before = np.cumsum(upto, axis=1) - upto
        below[:] = upto[-1]
        return np.abs(upto[:, compared] / own[compared] - before[:, compared] / earlier[compared]).max(axis=0)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        below, greatest, waiting = None, np.zeros(len(compared)), None
        for batch in batches:
            if below is None:
                below = starts[batch["part"].iloc[0]].copy()
            rows = batch if waiting is None else pd.concat([waiting, batch])
            # The last value may go on in the next batch.
            last = rows["value"] == rows["value"].iloc[-1]
            rows, waiting = rows[~last], rows[last]
            block = (rows["value"] != rows["value"].shift()).cumsum() // BLOCK_VALUES
            for _, part in rows.groupby(block):
                greatest = np.maximum(greatest, block_distances(part, below))
        if waiting is not None:
            greatest = np.maximum(greatest, block_distances(waiting, below))
            yield pd.DataFrame({"place": compared, "distance": greatest})

    return ranged.select("value", "place", "n", "part").mapInPandas(compare, "place int, distance double").groupBy("place").agg(F.max("distance").alias("distance"))
