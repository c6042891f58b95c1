"""Sources and sinks: annotation lines, junction files, sample sheets, TSV tables."""
