"""Generic relational building blocks composed by the jobs."""
