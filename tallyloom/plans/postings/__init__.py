"""Job advert pipelines: ingest job board search responses into a cleaned, tagged table and report on it."""
