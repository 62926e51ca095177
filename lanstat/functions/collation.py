"""Name order for Swedish place names.

Swedish sorts å, ä, ö after z, in that order, with upper and lower case of
a letter together; a binary sort would put Ä before Å.  Spark's ICU
collation ``sv`` gives that order inside ``orderBy`` and range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SWEDISH = "sv"


def swedish(name: Column | str) -> Column:
    """``name`` compared in Swedish collation (for sort keys)."""
    return F.collate(F.col(name) if isinstance(name, str) else name, SWEDISH)
