"""Live jobs on Structured Streaming.

Every job reads its inputs as file streams with fixed schemas, writes each
micro-batch to ``<out>/data/batch=<id>`` (replaced as a whole, so a replayed
batch cannot duplicate rows) and keeps its progress in
``<out>/_checkpoint``. Changelogs are reread for every micro-batch, and the
highest ``seq`` used is logged per batch id so a replayed batch sees exactly
the changelog it saw the first time.
"""
