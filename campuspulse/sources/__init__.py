"""Readers for the stored tables, the raw record dump and exported model inputs."""
