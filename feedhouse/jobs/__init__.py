"""Batch jobs that read and write table folders. Each is safe to rerun and replaces its previous output."""
