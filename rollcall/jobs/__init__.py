"""Batch jobs that write data: fetching, producing, loading and maintaining the users table."""
