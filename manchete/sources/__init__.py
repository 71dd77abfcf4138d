"""Readers of the lake's tables, search payloads and the news-search fan-out."""
