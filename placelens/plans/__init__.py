"""End-to-end jobs: silver and gold builds, upserts, and the runnable jobs
that read a folder of raw tables."""
