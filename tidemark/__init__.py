"""tidemark: Spark jobs for an online shop's sales tables and clickstream.

Batch reports, ingest jobs with quarantine, Structured Streaming jobs,
approximate analytics, graph and machine-learning jobs, all written as
DataFrame plans so Catalyst and adaptive execution choose the physical
strategy.
"""

__version__ = "0.1.0"
