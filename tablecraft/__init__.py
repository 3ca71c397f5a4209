"""tablecraft: analytics jobs written as plain PySpark DataFrame functions.

The package is organised by layer:

* ``sources``   – typed loading of the raw landing tables.
* ``functions`` – Column expressions (tokenising, quote-aware splitting,
  strict number and timestamp parsing).
* ``operators`` – generic table operators (ranking, gap-free row index,
  running maxima, radius join, convex-hull pruning, hash sampling).
* ``plans``     – the domain jobs: access log, corpus words, point
  catalogue, smart meters, census forests, rating recommendations.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
