"""End-to-end jobs: warehouse loads and rebuilds, and one job per report."""
