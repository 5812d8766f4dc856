"""nightaudit: reservation analytics and record reconciliation on Spark.

The library turns hotel back-office exports (booking exports, hotel and
channel order exports, guest rosters, sectioned group reports, recognised
booking texts and typed-in daily figures) into reports and reconciliations,
for many properties and years of data at once.

Layout:
  functions/  Column -> Column expressions (cleaning, lenient parsing, formatting)
  sources/    declared-schema reads, versioned writes, workbook codecs
  operators/  DataFrame -> DataFrame building blocks
  plans/      the queries and jobs, each a function of (spark, data_dir)
  streaming/  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
