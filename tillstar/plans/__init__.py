"""Multi-stage jobs that write tables into run folders."""
