"""Readers for tables, text files, message-queue records and generated records."""
