"""Readers and writers for impression logs, model scores, requests and CSV exports."""
