"""marquee: rating analytics and recommendation on Spark DataFrames.

Subpackages:

* ``sources``    readers and writers for the rating exports (Parquet, CSV, TSV).
* ``functions``  column expressions shared by every job (validity, clipping,
                 vector maths, text normalisation, date parsing).
* ``operators``  DataFrame-to-DataFrame building blocks: cleaning, ordering,
                 splits, statistics, top-k, neighbours, ALS and biased MF.
* ``plans``      the published jobs: each reads the tables of a data folder and
                 returns one DataFrame.
* ``streaming``  Structured Streaming versions of the ingest and rolling stats.
"""

__version__ = "0.1.0"
