"""tallyspark: keyed count analytics on Spark DataFrames and Structured Streaming.

The library works on count reports of the form (state, gender, year, name, number),
where ``number`` is a weight: "how many babies were given this name" rather than a
row count. It ingests delimited text lines and sets malformed ones aside, sums the
weights per key per micro-batch or cumulatively, sorts and ranks the sums, answers
popularity / likely-year / likely-gender / before-after questions, and profiles how
batch interval, storage level and partition count affect a streaming workload.

Layout:

* ``functions`` - column expressions (line parsing, Java-compatible string hash,
  output formatting).
* ``sources``   - readers and writers: tables, CSV history, watched text folders,
  per-batch text sinks, chunked line files.
* ``operators`` - DataFrame -> DataFrame building blocks (totals, ranking, running
  totals, insights, profiling, sketches, models).
* ``plans``     - complete batch jobs over the stored tables.
* ``streaming`` - complete Structured Streaming jobs over a watched folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
