"""Regional statistics on Spark.

Slices long-format statistical cubes (population by region, age band, sex
and year; vehicles by region, vehicle type and year), decodes the
prefix-coded geography into county, municipality and sub-area
dimensions, aggregates and reshapes the counts, and joins the two facts
into per-capita rates.  Every operator is a function from DataFrames to a
DataFrame, planned by Catalyst; see ``lanstat.queries`` for the named
reports that read the stored tables.
"""

__all__ = ["codes", "session"]
