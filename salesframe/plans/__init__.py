"""The jobs: label extraction, sales panel, features, profiling, models."""
