"""The case record and metadata feeds sent to the statistics receiver."""
