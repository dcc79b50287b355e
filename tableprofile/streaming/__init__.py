"""Streaming versions of the analyses, kept current as table files arrive."""
