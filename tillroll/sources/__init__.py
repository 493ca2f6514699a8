"""Data sources and sinks: landing area, processed zone, quarantine and warehouse."""
