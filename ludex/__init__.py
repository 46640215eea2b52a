"""ludex: storefront analytics for a digital game store, written as Spark DataFrame jobs.

The package turns the store's tables (accounts, games, genre tags, purchases, reviews,
payment cards, payout accounts) and its two raw feeds (the cart click log and the web form
log) into catalog pages, rankings, dashboards, revenue reports, cart state, checked
ingestion and integrity audits. Every operator is a function from DataFrames to a
DataFrame, so Catalyst sees one plan per job and can push filters into the Parquet scans.

Layout:
    sources    fixed table schemas, loading, versioned snapshot writes
    functions  column expressions (money, text matching, form parsing, dates)
    operators  the relational building blocks (catalog, views, reports, carts, ingest, integrity)
    plans      named jobs of (spark, root) that compose operators into pages and pipelines
    streaming  Structured Streaming versions of the cart and form jobs
"""

__version__ = "0.1.0"
