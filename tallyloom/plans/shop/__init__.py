"""Web shop pipelines: ingestion of events, visitors and orders, and reporting by trading calendar."""
