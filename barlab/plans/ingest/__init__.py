"""Bar ingestion: API responses, stored history, upserts and the nightly run."""
