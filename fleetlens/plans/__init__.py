"""Plans shared by many jobs: picking captures, deduplicating pulls, and the
load jobs that keep durable history tables."""
