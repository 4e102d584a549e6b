"""hotgrid: spatio-temporal hot-spot analytics on Spark.

Two analyses sit at the core:

* hot zones - count located events (taxi pickups) inside rectangular zones with a
  bucketed spatial range join;
* hot cells - rank space-time grid cells (0.01 degree x 0.01 degree x 1 day) by the
  Getis-Ord Gi* statistic, computed with offset-expanded aggregations instead of
  pairwise cell comparisons.

Everything is expressed with the DataFrame API so that Catalyst prunes columns,
pushes filters into the Parquet scan and keeps the work distributed.

Layout:
    functions/  column expressions: text parsing, cell coordinates, SQL functions
    operators/  DataFrame -> DataFrame building blocks (range join, neighbourhoods,
                Gi*, components, deduplication, merges, sketches)
    sources/    readers and writers (Parquet tables, headerless CSV inputs, sinks)
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
