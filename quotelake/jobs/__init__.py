"""Batch jobs that write and maintain the tables of a lake."""
