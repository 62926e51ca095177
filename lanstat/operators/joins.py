"""How small tables are joined.

Dimension joins carry no broadcast hint.  Catalyst broadcasts a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and with
AQE on, a join planned as sort-merge is switched to a broadcast once the
measured size of the shuffled side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``.  Either way the size is
checked before anything is broadcast, and a dimension that has grown past
the threshold falls back to a shuffle join.  No extra job is run to count
rows while a plan is being built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast limit the reports are planned for (estimated or measured bytes).
BROADCAST_THRESHOLD = "64MB"


def broadcast_if_small(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df``, checkpointed, with a broadcast hint if it has ``most`` rows or fewer; a larger one is left to a shuffled join.

    For computed rows of a few short values, whose size Catalyst estimates
    badly; what is broadcast stays under some tens of MB.
    """
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= most else stored
