"""Jobs: each reads the card system's tables from a folder and returns a
DataFrame (some also write their output first)."""
