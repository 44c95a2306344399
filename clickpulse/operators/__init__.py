"""DataFrame operators of the click-stream jobs; each works on tables and, where Spark allows, on streams."""
