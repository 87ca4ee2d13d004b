"""Readers for the message export, the configuration tables and live topics."""
