"""Structured Streaming jobs: ingest landings, track current answers, keep tables current.

Every sink is written from ``foreachBatch`` into a folder named after the
micro-batch id with overwrite mode, so a batch replayed after a failure
replaces its own output instead of adding to it; together with the query
checkpoint this gives exactly-once results.
"""
