"""keelson: event analytics on Spark DataFrames.

Clickstream metrics (page views, unique visitors, ad and channel counts),
running per-key statistics, tumbling and sliding windows with late data,
sensor alerts, and the first layer of a real-time warehouse (app-log repair
and split, change-record filtering, routing and dimension upserts).

Layout:
    sources/    readers and writers (tables, line feeds, topics, JDBC, archives)
    functions/  column expressions shared by the jobs (time, tokens, JSON, numbers)
    operators/  DataFrame -> DataFrame building blocks (scans, windows, lateness, alerts)
    plans/      the named jobs over the feed tables, one function per job
    streaming/  Structured Streaming forms of the jobs that keep state
"""

__all__ = ["session"]
