"""marketflow: Spark jobs for a marketplace's product, search and telemetry data.

The package turns the data flows of a small marketplace — product submissions,
moderation, an append-only catalog, name search, a search log with a running
"most searched" recommendation, topic mirroring and broker metric
normalization — into DataFrame and Structured Streaming jobs that serve batch
and streaming inputs alike.

Layout:
    functions/  column expressions (strict JSON, UTF-8, text matching)
    sources/    readers and writers for topics, product files, catalogs, tables
    operators/  DataFrame -> DataFrame transformations, one concern per module
    streaming/  checkpointed streaming jobs built from the operators
    plans/      end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
