"""Readers and writers at the edges of the lake: raw tables, landing files,
catalog tables and relational databases."""
