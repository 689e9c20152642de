"""Table operators: staging, enrichment, marts, checks, profiles and reports."""
