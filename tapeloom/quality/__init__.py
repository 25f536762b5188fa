"""Data quality: generic checks, nightly mart assertions, profiling and the end-of-run report."""
