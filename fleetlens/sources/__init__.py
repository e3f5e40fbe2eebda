"""Readers and writers at the edges: stored tables, the topic, exports, archives."""
