"""Structured Streaming forms of the ingest and refresh jobs.

Sources here are file streams over landed Parquet (a message-topic source
plugs in the same way where its connector is installed). Sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that name their
output by batch id, so a micro-batch replayed after a restart rewrites the
same files instead of adding rows.
"""
