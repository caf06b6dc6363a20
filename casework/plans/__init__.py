"""Whole runs: the weekly refresh, the first load, the full rebuild and the scheduled run."""
