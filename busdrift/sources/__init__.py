"""Readers and writers: landed polls, poller responses, route pages and KPI sinks."""
