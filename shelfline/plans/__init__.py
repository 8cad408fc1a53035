"""The jobs: one function per query, taking (spark, root) and returning a DataFrame."""
