"""Structured Streaming forms of the stateful jobs.

Stateful series logic runs in ``applyInPandasWithState`` keyed by series
(see ``voltaic.streaming.series_state``); stateless routing and parsing
are plain streaming transformations; sinks are exactly-once file sinks or
idempotent ``foreachBatch`` writes keyed by batch id.
"""
