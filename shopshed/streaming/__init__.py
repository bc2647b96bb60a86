"""Streaming updates to saved tables from site requests, block revisions and receipts."""
