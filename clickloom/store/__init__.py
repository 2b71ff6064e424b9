"""Durable feature and aggregate tables that support incremental updates."""
