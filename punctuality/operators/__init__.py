"""Relational building blocks: counting, ranking, dictionary lookups and sketches."""
