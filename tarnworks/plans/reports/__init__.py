"""Pipelines that extract text, financial statements and sentiment from uploaded quarterly report PDFs."""
