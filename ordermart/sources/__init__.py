"""Declared schemas, source readers, landing-file parsing and sinks."""
