"""Idempotent batch jobs that read and write a store. Rerunning a job does not duplicate its output."""
