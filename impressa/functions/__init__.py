"""Column-expression builders shared by batch, streaming and scoring jobs."""
