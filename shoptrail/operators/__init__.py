"""DataFrame -> DataFrame operators over records, events, commits and samples."""
