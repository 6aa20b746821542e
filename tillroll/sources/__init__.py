"""Reading landed feeds and landing raw files."""
