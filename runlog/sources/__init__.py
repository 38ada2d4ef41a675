"""Reading and writing runlog tables: snapshot folders, the tiered store, files."""
