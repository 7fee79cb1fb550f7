"""Typed readers and writers of the stored tables and of the raw text files."""

from cinerank.sources.keyed import change_keyed_table, create_keyed_table, read_keyed_table
from cinerank.sources.tables import (load_movies_text, load_ratings_text, load_tags_text,
                                     read_table, write_table)

__all__ = ["read_table", "write_table", "load_movies_text",
           "load_ratings_text", "load_tags_text",
           "create_keyed_table", "read_keyed_table", "change_keyed_table"]
