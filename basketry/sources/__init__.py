"""Readers and landing steps for the RAW and STAGE layers."""
