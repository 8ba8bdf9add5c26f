"""A support assistant built on a programming forum: joined threads, their search index, answers and maps."""
