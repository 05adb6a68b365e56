"""Sources (landed feeds, CSV files, stored tables) and table sinks."""
