"""End-to-end pipelines: job launch, ordered report publishing, restarts and output reconciliation."""
