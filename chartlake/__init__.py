"""chartlake: a PySpark lake for daily "most popular" music-video charts.

Landed API pages become one raw JSON chart document per region and UTC day,
raw documents are exploded into a bronze zone that keeps every item field,
and bronze is refined into a flat, typed silver table of videos with their
view, like and comment counts.  Around that ingest sit data-quality reports,
chart analytics over the silver history, approximate sketches, co-charting
recommendations and Structured Streaming versions of the ingest.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; I/O stays at the edges in :mod:`chartlake.sources`.
"""

__version__ = "0.1.0"
