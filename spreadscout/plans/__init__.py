"""Restartable batch jobs that read files from the landing area and update the warehouse."""
