"""Query plan utilities: lineage truncation, concurrent job execution and EXPLAIN output parsing."""
