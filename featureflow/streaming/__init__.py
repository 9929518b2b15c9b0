"""Structured Streaming jobs: windowed features, running totals, stateful clean-up."""
