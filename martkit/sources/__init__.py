"""Typed table readers, raw extract parsers and the shared table store."""
