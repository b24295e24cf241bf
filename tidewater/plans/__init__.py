"""The pipelines, each a set of DataFrame functions plus jobs over a folder of tables."""
