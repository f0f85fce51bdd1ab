"""Readers, writers and declared schemas of the raw inputs."""
