"""Models that are fitted on the scan history, saved, and reloaded for scoring."""
