"""Sums of equally long arrays over many rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame


def summed_arrays(rows: DataFrame) -> dict[object, np.ndarray]:
    """Element-wise sum of ``values`` for each ``key``, as doubles, on the driver.

    Executors add up what they hold before anything is shuffled.  Only for few
    keys and arrays whose length doesn't depend on the data.
    """
    total = Summarizer.sum(array_to_vector(rows["values"]))
    found = rows.groupBy("key").agg(vector_to_array(total).alias("total")).collect()
    return {row["key"]: np.array(row["total"]) for row in found}
