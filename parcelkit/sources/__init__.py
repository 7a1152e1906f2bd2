"""Readers for the input tables and CSV lists, and the file exports."""
