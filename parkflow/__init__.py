"""parkflow: car-park occupancy analytics on Spark DataFrames.

The package turns landed availability and weather feeds into a unified
snapshot table, keeps a facility dimension and fact tables up to date, and
answers the dashboard and map questions (current state, rollups, trends,
heatmaps, nearest available facility) as lazy DataFrame plans.

Layout:
    functions/  column expressions (rounding, weather codes, distance, time)
    sources/    table, lake, CSV and JDBC readers and writers
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs taking (spark, table_dir) and returning a DataFrame
    streaming/  Structured Streaming versions of the load and state jobs
"""

__version__ = "0.1.0"
