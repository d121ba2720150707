"""Change data capture on Apache Spark.

Row-level database changes are captured as JSON events on topics. This package publishes those events,
ingests them into an append-only history ("bronze"), derives tables and audits from that history, and
monitors the CDC connectors.
"""

__version__ = "0.1.0"
