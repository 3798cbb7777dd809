"""courtside: Spark jobs for a sports-results and viewer-events platform.

Raw game files, live score polls and viewer playback messages are landed,
validated and deduplicated into Silver tables; team, player and audience
statistics and rolling momentum features are computed into Gold; features
are rendered as text, embedded into a keyed vector index, and questions are
answered by top-k similarity search with pluggable models.

Subpackages:
  sources    declared schemas, table readers, Bronze landing, index snapshots
  functions  column expressions shared by the operators (time, text, vectors, privacy)
  operators  DataFrame -> DataFrame building blocks
  plans      end-to-end jobs over a folder of tables, one per published table
  streaming  Structured Streaming forms of the ingest and refresh jobs
"""

__version__ = "0.1.0"
