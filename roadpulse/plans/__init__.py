"""Multi-step jobs over a persisted store: setup, the end-to-end pipeline, recovery, backfill and retention."""
