"""Readers and writers for landing files, the table store, backups and external databases."""
