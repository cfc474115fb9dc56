"""Readers and writers: declared input schemas, the volume feed ingest and the stage-table store."""
