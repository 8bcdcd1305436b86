"""playmetrics: Spark jobs that turn a game store's raw catalogue, player-count feeds and
price history into a typed star schema, an enriched daily view, data-quality reports and
player-activity analytics.

Layout:
    sources/    readers for the raw tables and the tolerant catalogue CSV parser
    functions/  Column -> Column helpers (dates, text, numbers)
    operators/  reusable DataFrame -> DataFrame operators (cleaning, reshaping, checks, series)
    plans/      the star-schema tables, the enriched view, reports and the batch build
    sinks/      versioned table publishing, CSV export and views
    streaming/  Structured Streaming forms of the roll-up, the enriched view and the upsert
    jobs        one function per named job, each taking (spark, raw_dir)
"""

__version__ = "0.1.0"
