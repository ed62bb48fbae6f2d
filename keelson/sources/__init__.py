"""Readers and writers: feed tables, line feeds, topics, JDBC tables and archives."""
