"""Sources and sinks: tables, the lexicon file, the line archive, topics and the search index."""
