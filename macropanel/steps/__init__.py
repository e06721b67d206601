"""Individual steps of the jobs and reports, each runnable in isolation to inspect its output."""
