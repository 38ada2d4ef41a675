"""Column expressions: globs, privacy rules, payload text, metadata and UTC fields."""
