"""Batch jobs that write or repair tables and reports. Each is safe to rerun."""
