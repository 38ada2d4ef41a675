"""The named queries, each a function of (spark, path) over a snapshot folder."""
