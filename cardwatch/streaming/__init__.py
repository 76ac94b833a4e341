"""Incremental jobs on Structured Streaming.

* :mod:`cardwatch.streaming.transactions` - raw transactions arriving as
  files: assessed row by row, deduplicated against every id kept before (keyed
  state), written once to a assessed table; the monthly trend, headline figures
  and client profiles are kept current from that table by streaming
  aggregations.
* :mod:`cardwatch.streaming.labels` - fraud label documents merged into the
  clean label table as they arrive; the first label per transaction stays.
* :mod:`cardwatch.streaming.panels` - the dashboard's monthly figures, changed by
  new transactions and by fraud labels that arrive before or after them.
* :mod:`cardwatch.streaming.alerts` - model scores raising one alert per
  transaction, upgraded in place when a higher score arrives.

Every query keeps its progress in a checkpoint folder, so it can stop at any
point and restart without losing or repeating a row.
"""
