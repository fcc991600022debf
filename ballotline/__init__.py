"""ballotline: live election tallies on Spark.

Landed profile fetches become voters and candidates, voters become one vote
each in a replay-safe ledger, and vote messages feed running totals that are
published as changelogs and copied to a search index.  Every step is a
DataFrame function, shared by batch jobs and Structured Streaming queries.

Layout:

* ``sources``   -- readers for stored tables, landed topics and profile documents
* ``functions`` -- column expressions (UTF-8 repair, strict JSON fields, names, times)
* ``operators`` -- DataFrame -> DataFrame steps (decode, tally, first vote wins, ...)
* ``sinks``     -- replay-safe writers for tables, topics and the search index
* ``streaming`` -- Structured Streaming queries built from the operators
* ``plans``     -- whole jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
