"""cinerank: a PySpark recommendation analytics engine for a movie-rating service.

The library turns a movie catalogue, a ratings history, free-text tags, a raw
application log and a log of service requests into popularity statistics,
per-genre rankings, collaborative-filtering recommendations, item similarities,
text search results, real-time re-ranked lists and blended personal feeds.
Every operator is a plain function from DataFrames to DataFrames and answers a
whole table of users or requests in one Spark job.

Sub-packages:

* ``sources``   -- typed readers and writers of the stored tables and text files
* ``functions`` -- column expressions shared by the operators (trimming, time,
  hashing, tokenising, number formatting)
* ``operators`` -- the DataFrame operators (statistics, lists, lookups,
  collaborative filtering, similarity, search, real-time scoring, blending,
  table maintenance)
* ``plans``     -- the batch jobs and request feeds, composed from operators
* ``streaming`` -- Structured Streaming jobs over the rating log
"""

__version__ = "0.1.0"
