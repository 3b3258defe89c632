"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a reference or summary side may have to be shipped
# to every executor.  A million narrow rows is tens of megabytes.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, stored: bool = False) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows.

    The side (normally an aggregate or a reference list) is checkpointed to
    the shared checkpoint folder first, so it is computed once: the size
    check and the join both read the stored rows.  Beyond the limit the side
    is left alone and Spark shuffles both sides of the join, with adaptive
    execution splitting skewed keys.  Pass ``stored=True`` for a side that is
    already checkpointed.
    """
    side = df if stored else df.checkpoint()
    n = side.limit(limit + 1).count()
    return F.broadcast(side) if n <= limit else side

