"""Readers and writers: typed scans, CSV files, text drops and report sinks."""
